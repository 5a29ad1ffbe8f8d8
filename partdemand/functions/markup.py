r"""Select elements, attributes and text from HTML with Spark regular expressions.

Spark's `xpath` functions require well-formed XML, and a Python parser would serialize every page
out of the JVM. Instead, `tokens` replaces tag brackets with two control characters, and `nesting`
resolves where each element ends. Elements at any depth can then be extracted with
non-backtracking patterns.

In this module, an *element* is a string: a start tag followed by the element's content. The cell
`<td id="a">x<br></td>` is represented as `\x02td id="a"\x03x\x02br\x03`.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from partdemand.functions.common import let, replaced
from partdemand.functions.elements import (
    CLOSE,
    ESCAPES,
    NAME_END,
    OPEN,
    REPAIR_MARK,
    VOID,
)
from partdemand.functions.nesting import FLAT_DEPTH, is_open, label_end_tags
from partdemand.functions.tokens import ATTRIBUTE, mark_tags, unfinished_token


@dataclass(frozen=True)
class Tag:
    """A start tag selector, e.g. `Tag("a").has("href")`. Matches any tag if no name is given."""

    name: str | None = None
    conditions: str = ""

    def has(self, attribute_name: str) -> "Tag":
        return self._where(f"(?={_skip_to_attribute(attribute_name)})")

    def lacks(self, attribute_name: str) -> "Tag":
        return self._where(f"(?!{_skip_to_attribute(attribute_name)})")

    def equals(self, attribute_name: str, value: str) -> "Tag":
        value = re.escape(value)
        value_pattern = rf"""(?-i:"{value}"|'{value}'|{value}[\s\x03])"""
        return self._where(
            rf"(?={_skip_to_attribute(attribute_name)}\s*=\s*{value_pattern})"
        )

    def contains(self, attribute_name: str, value: str) -> "Tag":
        value_pattern = (
            rf"""(?:"[^"]*?|'[^']*?|[^\s"'\x03]*?)(?-i:{re.escape(value)})"""
        )
        return self._where(
            rf"(?={_skip_to_attribute(attribute_name)}\s*=\s*{value_pattern})"
        )

    def _where(self, condition: str) -> "Tag":
        return replace(self, conditions=self.conditions + condition)

    @property
    def pattern(self) -> str:
        name = self.name or r"[a-z][^\s/\x03]*+"
        return rf"\x02{name}(?={NAME_END}){self.conditions}"


@cache
def scan(html: str) -> Column:
    """Parse a column of HTML pages into a struct, intended for use through `extraction.reader`:

    - `document`: the root element, with entities decoded and scripts removed;
    - `ends_inside`: the first of 'script', 'comment', 'tag', 'table' and 'div' that is still open
      at the end of the input, indicating a truncated page; otherwise null;
    - `needs_repair`: whether a browser would parse the page differently, in which case the other
      two fields are invalid.
    """

    def build_result(state: Column) -> Column:
        unclosed_tags = (
            F.when(is_open(state["stack"], name), name) for name in ("table", "div")
        )
        return F.struct(
            state["text"].alias("document"),
            F.coalesce(unfinished_token(state["text"]), *unclosed_tags).alias(
                "ends_inside"
            ),
            F.coalesce(state["text"].contains(REPAIR_MARK), F.lit(False)).alias(
                "needs_repair"
            ),
        )

    return let(
        label_end_tags(F.concat(F.lit(OPEN + CLOSE), mark_tags(F.col(html)))),
        build_result,
    )


def matches(element: Column, tag: Tag) -> Column:
    return F.rlike(element, F.lit(rf"(?i)\A{tag.pattern}"))


def find(element: Column, tag: Tag) -> Column:
    """Return the first matching descendant, or null."""
    return _first(
        element, rf"\A{_skip_to_tag(tag.pattern)}({_element_pattern(tag.name)})"
    )


def descendants(element: Column, tag: Tag) -> Column:
    """Return all matching descendants in document order, including nested matches."""
    return _extract_all(
        element, rf"{_skip_to_tag(tag.pattern)}(?=({_element_pattern(tag.name)}))\x02"
    )


def outermost(element: Column, tag: Tag) -> Column:
    """Return the matching descendants that are not nested inside another match."""
    return _extract_all(
        element, f"{_skip_to_tag(tag.pattern)}({_element_pattern(tag.name)})"
    )


def outermost_by_row(element: Column, tag: Tag) -> Column:
    """Like `outermost`, but insert an empty string wherever a table row starts between matches."""
    row = Tag("tr").pattern
    return _extract_all(
        element,
        f"{_skip_to_tag(f'{row}|{tag.pattern}')}(?:{row}|({_element_pattern(tag.name)}))",
    )


def children(element: Column, tag: Tag) -> Column:
    """Return the matching direct children. For tables, use `body_rows` and `cells`."""
    all_children = _extract_all(
        element, f"{_skip_to_tag(Tag().pattern)}({_element_pattern()})"
    )
    return F.filter(all_children, lambda child: matches(child, tag))


def flat_map(elements: Column, selector: Callable[[Column], Column]) -> Column:
    """Apply `selector` to each element and flatten the results into one array."""
    return F.flatten(F.transform(elements, selector))


def head_row(table: Column) -> Column:
    """Return the first row of the table's own `thead`, or null."""
    prefix = _content_pattern(
        rf"\x02(?!(?:table|thead){NAME_END})", _element_pattern("table")
    )
    return find(
        _first(table, rf"\A\x02{prefix}({_element_pattern()})", group=2), Tag("tr")
    )


def body_rows(table: Column) -> Column:
    """Return the table's own body rows, even if `tbody` or end tags are omitted."""
    return _outermost_by_name(table, "tr", skipping="caption|tfoot|thead")


def cells(row: Column, name: str = "td") -> Column:
    """Return the row's `td` or `th` cells, excluding those of nested tables."""
    return _outermost_by_name(row, name, skipping="th" if name == "td" else "td")


def text(element: Column) -> Column:
    """Return all text inside an element, concatenated without separators."""
    return _unescape(F.regexp_replace(element, r"\x02[^\x03]*\x03", ""))


def attribute(element: Column, name: str) -> Column:
    """Return the value of an attribute, or null if it is missing."""
    value_pattern = r"""(?:\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|[^\s\x03]*))?"""
    return _unescape(
        _first(element, rf"\A\x02[^\s/\x03]++{_skip_to_attribute(name)}{value_pattern}")
    )


def _extract_all(element: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract_all(element, F.lit(f"(?i){pattern}"), group)


def _first(element: Column, anchored_pattern: str, group: int = 1) -> Column:
    return F.get(_extract_all(element, anchored_pattern, group), 0)


def _skip_to_attribute(attribute_name: str) -> str:
    """Build a pattern that consumes whole attributes up to and including the given name."""
    target = rf"[\s/]*{re.escape(attribute_name)}(?=[\s/=\x03])"
    return f"(?:(?!{target}){ATTRIBUTE})*+{target}"


def _content_pattern(*tags: str) -> str:
    """Build a pattern for text interleaved with any number of the given tags."""
    return rf"(?>[^\x02]*)(?:(?:{'|'.join(tags)})[^\x02]*)*+"


def _skip_to_tag(start_tag: str) -> str:
    """Build a pattern from the previous match to the next `start_tag`, skipping the root's tag."""
    return r"\G(?:\A\x02)?+" + _content_pattern(rf"(?!{start_tag})\x02")


def _outermost_by_name(element: Column, name: str, skipping: str) -> Column:
    """Return the outermost `name` descendants, excluding those inside `skipping` elements."""
    skip_pattern = rf"(?=(?:{skipping}){NAME_END}){_element_tail_pattern()}"
    return F.array_remove(
        _extract_all(element, rf"({_element_pattern(name)})|\x02{skip_pattern}"), ""
    )


def _element_pattern(name: str | None = None) -> str:
    """Build a pattern for a whole element, excluding its end tag."""
    return rf"\x02{_element_tail_pattern(name)}"


def _element_tail_pattern(name: str | None = None) -> str:
    rest_of_tag = rf"(?={NAME_END})[^\x03]*+\x03"
    if name is None:
        content = _element_content_pattern(r"\k<name>", "label")
        return (
            rf"(?:(?:{VOID}){rest_of_tag}|(?<name>[^\s/\x03]++){rest_of_tag}{content})"
        )
    content = (
        "" if re.fullmatch(VOID, name) else _element_content_pattern(name, "named")
    )
    return f"{name}{rest_of_tag}{content}"


def _element_content_pattern(name: str, group: str) -> str:
    """Build a pattern for the content up to the end tag, matched by label or else by name."""
    labelled = rf"\x02(?<{group}>\d++ )\x03" + _content_pattern(
        rf"\x02(?!/\k<{group}>)"
    )
    other_tag = rf"\x02(?!/?+{name}{NAME_END})"
    unlabelled = _content_pattern(other_tag)
    for _ in range(FLAT_DEPTH):
        unlabelled = _content_pattern(other_tag, rf"\x02(?!/){unlabelled}\x02")
    return f"(?:{labelled}|{unlabelled})"


def _unescape(value: Column) -> Column:
    return replaced(
        value, [(escape, character) for character, escape in ESCAPES.items()]
    )
