"""Fallback parser for the rare pages where a browser would reparent or reopen elements.

Implements the parts of the HTML standard's tree construction that need more than a stack of open
tags: the list of active formatting elements and the adoption agency algorithm, foster parenting of
misplaced table content, and SVG, MathML and templates with arbitrary content. The output uses the
same format as `nesting`, so the same Spark expressions can query both.
"""

import html
import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from operator import attrgetter

from partdemand.functions import elements, tokens
from partdemand.functions.elements import CLOSE, ESCAPES, OPEN


def _name_set(pattern: str, prefix: str = "") -> frozenset[str]:
    return frozenset(prefix + name for name in pattern.split("|"))


# More element categories from the standard. SVG and MathML names are namespaced, e.g. "svg path".
_HOLDS_HTML = _name_set("desc|foreignobject|title", "svg ") | _name_set(
    "mi|mn|mo|ms|mtext", "math "
)
_ENDS_FOREIGN = _name_set(
    "b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|head|hr|i|img|li|listing|menu|meta|"
    f"nobr|ol|p|pre|ruby|s|small|span|strike|strong|sub|sup|table|tt|u|ul|var|{elements.HEADINGS}"
)
_SCRIPTS = _name_set("script|style") | _name_set("script|style", "svg ")
_HIDDEN = _SCRIPTS | _name_set(f"template|{elements.HIDDEN_TEXT}")
_NOT_INLINE = _HIDDEN | _name_set("base|link|meta|param|source|textarea|title|track")
_ONLY_TEXT_KEPT = _name_set(f"{elements.SHAPES}|{elements.SHAPE_LABELS}", "svg ") | {
    "textarea"
}
_ANNOTATION = "math annotation-xml"
_FOREIGN_SCOPES = _HOLDS_HTML | {_ANNOTATION}
_SCOPES = _name_set(elements.SCOPES) | _FOREIGN_SCOPES
_HOLDS_ITEMS = _name_set(elements.LIST_ITEM_BOUNDARIES) | _FOREIGN_SCOPES
_SPECIAL = _name_set(elements.SPECIAL) | _FOREIGN_SCOPES
_FRAME = _name_set(elements.DOCUMENT_STRUCTURE)
_VOID = _name_set(elements.VOID)
_FORMATTING = _name_set(elements.FORMATTING)
_MARKERS = _name_set(elements.MARKERS)
_HEADINGS = _name_set(elements.HEADINGS)
_ENDS_PARAGRAPH = _name_set(elements.ENDS_PARAGRAPH)
_TABLE_FRAME = _name_set(elements.TABLE_STRUCTURE)
_TABLE_PARTS = _name_set(elements.TABLE_PARTS)
# Valid parents of each table element; the first is created implicitly if none is open.
_HOLDERS = {
    "td": ["tr"],
    "th": ["tr"],
    "tr": ["tbody", "tfoot", "thead"],
    "col": ["colgroup"],
}
# Wildcard name for any element outside the SVG and MathML namespaces.
_ANY_HTML = "*"
# Every new block reopens all unclosed formatting elements, so without a limit the tree could grow
# quadratically with page length. Evicting an element from the list does not lose any text.
MAX_ACTIVE_FORMATTING = 32

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_TOKEN = re.compile(
    r"(?P<text>(?:[^<]++|<(?![!?a-z]|/.))++)"
    rf"|<(?P<tag>(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>{tokens.REST_OF_TAG}))>"
    rf"|<(?:{tokens.COMMENT})",
    _FLAGS,
)
_SELF_CLOSING = re.compile(tokens.SELF_CLOSING, _FLAGS)
_UP_TO_ATTRIBUTE = rf"[^\s/]++(?>{tokens.ATTRIBUTE})*?[\s/]*+"
_HAS_FONT_STYLE = re.compile(
    rf"{_UP_TO_ATTRIBUTE}(?:color|face|size)(?![^\s/=])", _FLAGS
)
_ENCODES_HTML = re.compile(
    rf"""{_UP_TO_ATTRIBUTE}encoding\s*=\s*(["'])?(?:text/html|application/xhtml\+xml)"""
    r"(?(1)\1|(?!\S))",
    _FLAGS,
)
_CDATA = re.compile(r"<!\[CDATA\[(.*?)(?:\]\]>|\Z)", re.DOTALL)
_RAW_TEXT = {
    **{name: tokens.raw_text(name) for name in _name_set(elements.HIDDEN_TEXT)},
    **{name: tokens.raw_text(name) for name in ("textarea", "title", "xmp")},
    "script": tokens.SCRIPT_TEXT,
    "plaintext": ".*",
}
_ENTITY = re.compile(r"&(?:#x0*([0-9a-f]+);?|#0*(\d+);?|([a-z0-9]+[;=]?))", _FLAGS)
_ESCAPED = str.maketrans(ESCAPES)
_WITHOUT_BRACKETS = str.maketrans(
    {"\x00": "", OPEN: ESCAPES[OPEN], CLOSE: ESCAPES[CLOSE]}
)
_RANK = attrgetter("rank")
_CLOSED = -1


@dataclass(eq=False)
class _Element:
    """A tree node. `rank` increases with stack depth, so open elements compare without a search."""

    name: str
    tag: str
    rank: int = _CLOSED
    parent: "_Element | None" = None
    children: list = field(default_factory=list)

    def copy(self) -> "_Element":
        return _Element(self.name, self.tag)

    def take(self, child: "_Element | str", before_last: bool = False) -> None:
        if isinstance(child, _Element):
            child.parent = self
        self.children.insert(len(self.children) - before_last, child)

    def detach(self) -> None:
        """Remove this element from its parent, searching from the end, where open elements are."""
        siblings = self.parent.children
        del siblings[
            next(i for i in reversed(range(len(siblings))) if siblings[i] is self)
        ]


class _Tree:
    def __init__(self):
        self.stack = [_Element("", "", rank=0)]
        self.by_name: dict[str, list[_Element]] = defaultdict(list)
        # Active formatting elements, with one list per open cell or other marker.
        self.formatting: list[list[_Element]] = [[]]

    def nearest(
        self, names: Collection[str], boundaries: Collection[str] = ()
    ) -> _Element | None:
        """Return the innermost open element in `names`, unless a scope boundary opened after it."""
        candidates = (
            self.by_name[name][-1] for name in names if self.by_name.get(name)
        )
        innermost = max(candidates, key=_RANK, default=None)
        boundary = innermost and self.nearest(boundaries)
        return None if boundary and boundary.rank > innermost.rank else innermost

    def foreign_space(self) -> str:
        """Return the namespace for new tags: 'svg' or 'math' in foreign content, otherwise ''."""
        name = self.stack[-1].name
        tag = self.stack[-1].tag
        allows_html = name in _HOLDS_HTML or (
            name == _ANNOTATION and _ENCODES_HTML.match(tag)
        )
        return "" if allows_html else name.rpartition(" ")[0]

    def add_text(self, text: str) -> None:
        is_table_whitespace = self.stack[-1].name in _TABLE_FRAME and not text.strip(
            " \t\n\f\r"
        )
        if is_table_whitespace or self.foreign_space():
            self.stack[-1].take(text)
        else:
            self._reopen_formatting()
            self._place(text, self.stack[-1])

    def start(self, name: str, tag: str, self_closing: bool) -> None:
        ends_foreign = name in _ENDS_FOREIGN or (
            name == "font" and _HAS_FONT_STYLE.match(tag)
        )
        while ends_foreign and self.foreign_space():
            self._pop()
        is_svg_annotation = name == "svg" and self.stack[-1].name == _ANNOTATION
        namespace = "" if is_svg_annotation else self.foreign_space()
        if namespace or name in ("svg", "math"):
            if not namespace:
                self._reopen_formatting()
            self._insert(_Element(f"{namespace or name} {name}", tag))
            if self_closing:
                self._pop()
        elif name == "image":
            self.start("img", f"img{tag[len(name) :]}", self_closing)
        elif name == "select" and self.nearest([name], _SCOPES):
            self._close([name], _SCOPES)
        elif name == "col" or name in _TABLE_PARTS - {"table"}:
            if self.nearest(["table"], ["template"]):
                self._start_table_part(name, tag)
        elif name not in _FRAME and not (name == "form" and self.nearest(["form"])):
            self._make_way(name)
            in_table_structure = self.stack[-1].name in _TABLE_FRAME
            self._insert(element := _Element(name, tag))
            if name in _FORMATTING:
                self._activate(element)
            elif name == "form" and in_table_structure:
                self._pop()

    def end(self, name: str) -> None:
        while name in ("br", "p") and self.foreign_space():
            self._pop()
        if foreign_element := self.nearest(
            [f"svg {name}", f"math {name}"], [_ANY_HTML]
        ):
            self._pop_through(foreign_element)
        elif name in _FORMATTING:
            self._adopt(name)
        elif name == "template":
            self._close([name], [])
        elif name in _TABLE_PARTS:
            self._close([name], ["table", "template"])
        elif name == "form" and (form := self.nearest([name], _SCOPES)):
            while self.stack[-1].name in ("dd", "dt", "li", "option", "p"):
                self._pop()
            self._restack(form, form, [])
        elif name in _SPECIAL:
            extra_boundaries = {"li": {"ol", "ul"}, "p": {"button"}}.get(name, set())
            self._close(
                _HEADINGS if name in _HEADINGS else [name], _SCOPES | extra_boundaries
            )
        else:
            self._close([name], _SPECIAL)

    def _make_way(self, name: str) -> None:
        """Close the elements a start tag implicitly ends, and reopen formatting as needed."""
        if name in ("a", "nobr") and (previous := self._active(name)):
            self._adopt(name)
            if previous in self.formatting[-1]:
                self.formatting[-1].remove(previous)
                self._restack(previous, previous, [])
        elif name in ("li", "dd", "dt"):
            self._close([name] if name == "li" else ["dd", "dt"], _HOLDS_ITEMS)
        elif name in ("button", "option", "table"):
            self._close([name], _SPECIAL if name == "option" else _SCOPES)
        elif name == "input":
            self._close(["select"], _SCOPES)
        if name in _ENDS_PARAGRAPH:
            self.end("p")
        elif name not in _NOT_INLINE:
            self._reopen_formatting()
        if name in _HEADINGS and self.stack[-1].name in _HEADINGS:
            self._pop()

    def _start_table_part(self, name: str, tag: str) -> None:
        parent_names = _HOLDERS.get(name, ["table"])
        if parent := self.nearest(parent_names, ["table"]):
            while self.stack[-1] is not parent:
                self._pop()
        else:
            self._start_table_part(parent_names[0], parent_names[0])
        self.stack[-1].take(element := _Element(name, tag))
        self._push(element)

    def _place(self, child: _Element | str, parent: _Element) -> None:
        """Append a child, or foster-parent it just before a table that cannot contain it."""
        if parent.name in _TABLE_FRAME:
            self.nearest(["table"]).parent.take(child, before_last=True)
        else:
            parent.take(child)

    def _insert(self, element: _Element) -> None:
        self._place(element, self.stack[-1])
        self._push(element)

    def _active(self, name: str) -> _Element | None:
        return next(
            (entry for entry in reversed(self.formatting[-1]) if entry.name == name),
            None,
        )

    def _activate(self, element: _Element) -> None:
        """Add an active formatting element, keeping at most three identical entries.

        A full list evicts its oldest non-link element.
        """
        active = self.formatting[-1]
        duplicates = [entry for entry in active if entry.tag == element.tag]
        if len(duplicates) == 3:
            active.remove(duplicates[0])
        elif len(active) == MAX_ACTIVE_FORMATTING:
            active.remove(min(active, key=lambda entry: entry.name == "a"))
        active.append(element)

    def _reopen_formatting(self) -> None:
        active = self.formatting[-1]
        start = len(active)
        while start and active[start - 1].rank == _CLOSED:
            start -= 1
        for i in range(start, len(active)):
            active[i] = active[i].copy()
            self._insert(active[i])

    def _adopt(self, name: str) -> None:
        """Close a formatting element and reopen it in open blocks (adoption agency algorithm)."""
        for _ in range(8):
            element = self._active(name)
            if element is None:
                return self._close([name], _SPECIAL)
            if element.rank == _CLOSED:
                return self.formatting[-1].remove(element)
            if not self.nearest([name], _SCOPES):
                return None
            candidates = (
                self.stack[i] for i in range(self._place_of(element), len(self.stack))
            )
            block = next((node for node in candidates if node.name in _SPECIAL), None)
            if block is None:
                self.formatting[-1].remove(element)
                return self._pop_through(element)
            self._move_out(block, element)

    def _move_out(self, block: _Element, element: _Element) -> None:
        """Move `block` out of `element`: `<b><i><div>x` becomes `<b><i></i></b><i><div><b>x`."""
        active = self.formatting[-1]
        pos = self._place_of(element)
        block.detach()
        chain = [block]
        for count, node in enumerate(
            reversed(self.stack[pos + 1 : self._place_of(block)])
        ):
            if node in active and count >= 3:
                active.remove(node)
            elif node in active:
                active[active.index(node)] = wrapper = node.copy()
                wrapper.take(chain[0])
                chain.insert(0, wrapper)
        self._place(chain[0], self.stack[pos - 1])

        clone, children, block.children = element.copy(), block.children, []
        for child in children:
            clone.take(child)
        block.take(clone)
        active.insert(active.index([element, *chain][-2]) + 1, clone)
        active.remove(element)
        self._restack(element, block, [*chain, clone])

    def _place_of(self, element: _Element) -> int:
        return bisect_left(self.stack, element.rank, key=_RANK)

    def _indexes(self, element: _Element) -> list[list[_Element]]:
        """Return the `by_name` lists that index the element while it is open."""
        names = [element.name] if " " in element.name else [element.name, _ANY_HTML]
        return [self.by_name[name] for name in names]

    def _restack(
        self, first: _Element, last: _Element, replacements: list[_Element]
    ) -> None:
        """Replace the stack slice from `first` through `last` with at most as many elements."""
        span = slice(self._place_of(first), self._place_of(last) + 1)
        ranks = [old.rank for old in self.stack[span]]
        for old in self.stack[span]:
            for index in self._indexes(old):
                del index[bisect_left(index, old.rank, key=_RANK)]
            old.rank = _CLOSED
        for element, rank in zip(replacements, ranks):
            element.rank = rank
            for index in self._indexes(element):
                insort(index, element, key=_RANK)
        self.stack[span] = replacements

    def _push(self, element: _Element) -> None:
        if element.name not in _VOID:
            element.rank = self.stack[-1].rank + 1
            self.stack.append(element)
            for index in self._indexes(element):
                index.append(element)
        if element.name in _MARKERS:
            self.formatting.append([])

    def _pop(self) -> None:
        element = self.stack.pop()
        element.rank = _CLOSED
        for index in self._indexes(element):
            index.pop()
        if element.name in _MARKERS:
            self.formatting.pop()

    def _pop_through(self, element: _Element) -> None:
        while element.rank != _CLOSED:
            self._pop()

    def _close(self, names: Collection[str], boundaries: Collection[str]) -> None:
        if element := self.nearest(names, boundaries):
            self._pop_through(element)


def repair(page: str) -> tuple[str, str | None]:
    """Return the serialized root and any construct left unclosed at the end; see `markup.scan`."""
    tree = _Tree()
    remainder = _feed(page.translate(_WITHOUT_BRACKETS), tree)
    states = {
        "script": tree.nearest(_SCRIPTS),
        "tag": re.match(r"</?[a-z]", remainder, _FLAGS),
        "comment": re.match(r"<(?!!doctype)", remainder, _FLAGS),
        "table": tree.nearest(["table"]),
        "div": tree.nearest(["div"]),
    }
    return _serialize(tree.stack[0]), next(
        (state for state in states if states[state]), None
    )


def _feed(page: str, tree: _Tree) -> str:
    """Feed tokens to the tree, which determines where raw text starts. Return unparsed input."""
    pos = 0
    while True:
        if " " in tree.stack[-1].name and (cdata := _CDATA.match(page, pos)):
            tree.add_text(cdata[1])
            pos = cdata.end()
            continue
        if not (token := _TOKEN.match(page, pos)):
            return page[pos:]
        pos = token.end()
        name = (token["name"] or "").lower()
        if token["text"]:
            tree.add_text(_decode_entities(token["text"]))
        elif token["end"]:
            tree.end(name)
        elif name:
            self_closing = bool(_SELF_CLOSING.fullmatch(token["rest"]))
            tree.start(name, _decode_entities(token["tag"], in_tag=True), self_closing)
            if tree.stack[-1].name in _RAW_TEXT:
                text = re.compile(_RAW_TEXT[name], _FLAGS).match(page, pos)[0]
                pos += len(text)
                text = text.removeprefix("\n") if name == "textarea" else text
                tree.stack[-1].take(
                    _decode_entities(text) if name in ("textarea", "title") else text
                )


def _decode_entities(text: str, in_tag: bool = False) -> str:
    """Decode HTML entities using the same rules as `entities.decode_entities`."""

    def decode(entity: re.Match) -> str:
        hexadecimal, decimal, name = entity.groups()
        if name:
            is_literal = in_tag and name not in html.entities.html5
            return (
                entity[0]
                if is_literal
                else html.unescape(entity[0]).translate(_ESCAPED)
            )
        # Truncating is safe: eight digits already exceed the Unicode range.
        code_point = int(hexadecimal[:8], 16) if hexadecimal else int(decimal[:8])
        return (html.unescape(f"&#{code_point};") or chr(code_point)).translate(
            _ESCAPED
        )

    return _ENTITY.sub(decode, text)


def _serialize(root: _Element) -> str:
    fragments = [OPEN + CLOSE]
    stack = root.children[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            fragments.append(node)
        elif node.name in _VOID:
            fragments.append(f"{OPEN}{node.tag}{CLOSE}")
        elif node.name in _ONLY_TEXT_KEPT:
            stack += reversed(node.children)
        elif node.name not in _HIDDEN:
            label = f"{len(fragments)} "
            fragments.append(f"{OPEN}{node.tag}{CLOSE}{OPEN}{label}{CLOSE}")
            stack += [
                f"{OPEN}/{label}{node.name.split()[-1]}{CLOSE}",
                *reversed(node.children),
            ]
    return "".join(fragments)
