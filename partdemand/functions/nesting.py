r"""Resolve where each HTML element ends, at any depth and even in malformed markup.

A page is split into tokens, which are folded with a stack of open elements, as in a browser. Each
start tag pushed onto the stack gets a label, and its end tag, explicit or implied, gets the same
one: `<p>a<div>` becomes `<p><0 >a</0 p><div><1 >`. Unmatched end tags are dropped.

Most markup is shallow and well-formed. As an optimization that does not affect results, each such
fragment is a single token that passes through the fold unchanged; its elements end at their own
end tags, within `FLAT_DEPTH` levels. Here and in `markup`, tags are delimited by \x02 and \x03.

This parser never moves or reopens an element. Where a browser would, it emits `REPAIR_MARK`.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from partdemand.functions.common import let
from partdemand.functions.elements import (
    CLOSE,
    ENDS_PARAGRAPH,
    FORMATTING,
    HEADINGS,
    LIST_ITEM_BOUNDARIES,
    MARKERS,
    NAME_END,
    OPEN,
    REPAIR_MARK,
    SCOPES,
    SECTIONS,
    SPECIAL,
    TABLE_STRUCTURE,
    TABLE_PARTS,
    VOID,
)

_WELL_FORMED_INLINE = "span|b|i|em|strong|svg"
_BLOCK_DEPTH, _INLINE_DEPTH = 4, 2
FLAT_DEPTH = _BLOCK_DEPTH + _INLINE_DEPTH

# Tokens are folded in chunks, and each chunk is first tried against only the top of the stack.
# Both limit the size of the strings copied at each step.
_TOKENS_PER_CHUNK = 64
_STACK_WINDOW_SIZE = 64
_STACK_SENTINEL = OPEN + CLOSE


def _stack_entry(names: str) -> str:
    return rf"\x02/\d++ (?:{names})\x03"


def _stack_entries_except(names: str) -> str:
    return rf"(?:(?!{_stack_entry(names)})\x02/[^\x03]*+\x03)*+"


def _stack_through(name: str, boundaries: str) -> str:
    """Build a pattern for the stack through the nearest `name`, unless a boundary comes first."""
    return rf"{_stack_entries_except(f'{name}|{boundaries}')}(?:{_stack_entry(name)}|\x02\x03)"


def _stack_above(names: str) -> str:
    """Build a pattern for the stack entries above the nearest of `names`."""
    return rf"{_stack_entries_except(names)}(?:(?={_stack_entry(names)})|\x02\x03)"


# The open elements each tag closes, per the HTML standard's tree construction rules.
_SAME_NAME = r"\k<name>"
_CLOSING_RULES = {
    "td|th": _stack_above(f"tr|table|{SECTIONS}"),
    "tr": _stack_above(f"table|{SECTIONS}"),
    "col": _stack_above("colgroup|table"),
    f"caption|colgroup|{SECTIONS}": _stack_above("table"),
    "table": _stack_through("table", "caption|td|th"),
    "li": _stack_through("li", LIST_ITEM_BOUNDARIES),
    "dd|dt": _stack_through("dd|dt", LIST_ITEM_BOUNDARIES),
    "button": _stack_through("button", SCOPES),
    "input|select": _stack_through("select", SCOPES),
    "a|nobr|option": _stack_through(_SAME_NAME, SPECIAL),
    HEADINGS: rf"(?:{_stack_through('p', SPECIAL)})?(?:{_stack_entry(HEADINGS)}|\x02\x03)",
    ENDS_PARAGRAPH: _stack_through("p", SPECIAL),
    f"/(?:{TABLE_PARTS})": _stack_through(_SAME_NAME, "table"),
    f"/(?:{HEADINGS})": _stack_through(HEADINGS, SCOPES),
    "/p": _stack_through("p", f"button|{SCOPES}"),
    "/li": _stack_through("li", f"ol|ul|{SCOPES}"),
    rf"/(?!(?:p|li)\x02)(?:{SPECIAL})": _stack_through(_SAME_NAME, SCOPES),
    r"/[^\x02]++": _stack_through(_SAME_NAME, SPECIAL),
}
# Stack states in which a tag makes a browser move an element, or ignore or rename the tag.
_MISNESTING_RULES = {
    # A formatting element closed while a block inside it is still open.
    f"a|nobr|/(?:{FORMATTING})": (
        f"{_stack_entries_except(f'{_SAME_NAME}|{SPECIAL}')}(?={_stack_entry(SPECIAL)}){_stack_through(_SAME_NAME, MARKERS)}"
    ),
    # A non-table element between table parts, or a table part outside any table.
    rf"(?!(?:col|{TABLE_PARTS})\x02)[a-z][^\x02]*+": _stack_entry(TABLE_STRUCTURE),
    rf"(?!table)(?:col|{TABLE_PARTS})": rf"{_stack_entries_except('table')}\z",
    "/tbody": _stack_entries_except(f"table|{SECTIONS}") + _stack_entry("table"),
    "form": _stack_through("form", "form"),
    # Legacy alias of `img`.
    "image": "",
}
# Matches a tag name followed by the elements it closes, if a browser would still track one of them:
# a formatting element not cleared by the end of a cell, or a form not closed solely by its end tag.
_ACTIVE_FORMATTING = (
    rf"\A/?+(?<name>[^\x02]*+)(?:{_stack_entries_except(MARKERS)}{_stack_entry(MARKERS)})*+{_stack_entries_except(FORMATTING)}"
    rf"\x02/\d++ (?!{_SAME_NAME}\x03\z)|\A(?!/form{_stack_entry('form')})[^\x02]*+{_stack_entries_except('form')}\x02/"
)


def _rules_pattern(rules: dict[str, str]) -> str:
    """Build a pattern for a tag name followed by the stack, using the first matching rule."""
    alternatives = (rf"(?:{names})(?![^\x02]){stack}" for names, stack in rules.items())
    return rf"\A(?=/?+(?<name>[^\x02]*+))(?:{'|'.join(alternatives)})"


_ENDED = _rules_pattern(_CLOSING_RULES)
_DISORDERED = _rules_pattern(_MISNESTING_RULES)


def _well_formed_element(names: str, group: str, *children: str) -> str:
    """Build a pattern for a closed element with only text, comments, img/br/input or `children`."""
    empty = rf"\x02(?:(?:img|br|input)(?={NAME_END})[^\x03]*+)?+\x03"
    content = rf"[^\x02]*+(?:(?!\x02/)(?:{'|'.join((*children, empty))})[^\x02]*+)*+"
    return rf"\x02(?<{group}>{names})(?={NAME_END})[^\x03]*+\x03{content}\x02/\k<{group}>\x03"


def _well_formed_inline(group: str, depth: int = _INLINE_DEPTH) -> str:
    inner = [_well_formed_inline(f"{group}i", depth - 1)] if depth > 1 else []
    return _well_formed_element(_WELL_FORMED_INLINE, group, *inner)


def _well_formed_block(group: str, depth: int = _BLOCK_DEPTH) -> str:
    leaf = _well_formed_element(
        "a|p|button", f"{group}a", _well_formed_inline(f"{group}i")
    )
    if depth == 0:
        return leaf
    return f"{_well_formed_element(f'div|{_WELL_FORMED_INLINE}', group, _well_formed_block(f'{group}b', depth - 1))}|{leaf}"


_SINGLE_TAGS = r"\x02[^\x02]*+"
_WELL_FORMED_CELL = _well_formed_element(
    "td|th", "cell", _well_formed_block("inner"), r"\x02hr\x03"
)
_WELL_FORMED_ROW = rf"\x02tr(?={NAME_END})[^\x03]*+\x03(?:{_WELL_FORMED_CELL}|\s++|\x02\x03)*+\x02/tr\x03"
_TOKENS = rf"(?i)(?:(?:{_WELL_FORMED_ROW}\s*+)++|{_well_formed_block('outer')})[^\x02]*+|{_SINGLE_TAGS}"
_LONE_START = r"[^\x02]*+\z"
# A tag nested in a well-formed fragment could close these elements, so a page that leaves one open
# is split at every tag.
_UNCLOSED_TAG = rf"(?i)\A\x02(?:a|p|button)(?={NAME_END}){_LONE_START}"


def label_end_tags(marked_html: Column) -> Column:
    """Resolve and label the end tags of a page that starts with a tag and has its brackets marked.

    Returns a struct of the `text` with explicit end tags and the `stack` of unclosed elements.
    """

    def tokenize(page: Column) -> Column:
        def retokenize_if_unclosed(tokens: Column) -> Column:
            has_unclosed_tag = F.exists(
                tokens, lambda piece: piece.rlike(_UNCLOSED_TAG)
            )
            return F.when(has_unclosed_tag, _extract_all(page, _SINGLE_TAGS)).otherwise(
                tokens
            )

        return let(_extract_all(page, _TOKENS), retokenize_if_unclosed)

    def fold_tokens(tokens: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.array_size(tokens), F.lit(_TOKENS_PER_CHUNK)),
            _parser_state(F.lit(""), F.lit("")),
            lambda state, start: _fold_chunk(
                state, F.slice(tokens, start, _TOKENS_PER_CHUNK)
            ),
        )

    return let(F.transform(let(marked_html, tokenize), _parse_token), fold_tokens)


def is_open(stack: Column, name: str) -> Column:
    return stack.contains(f" {name}{CLOSE}")


def _extract_all(page: Column, pattern: str) -> Column:
    return F.regexp_extract_all(page, F.lit(pattern), 0)


def _parser_state(text: Column, stack: Column) -> Column:
    """Build a struct of the output so far and the pending labelled end tags, innermost first."""
    return F.struct(text.alias("text"), stack.alias("stack"))


def _parse_token(piece: Column, number: Column) -> Column:
    opens_element = piece.rlike(
        rf"(?i)\A\x02(?!(?:{VOID}){NAME_END})[a-z]{_LONE_START}"
    )
    text_after_end_tag = F.when(
        piece.startswith(f"{OPEN}/"), F.substring_index(piece, CLOSE, -1)
    )
    return F.struct(
        F.lower(F.regexp_extract(piece, r"\A\x02(/?[^\s/\x03]*)", 1)).alias("name"),
        text_after_end_tag.otherwise(piece).alias("text"),
        F.when(opens_element, F.concat(number.cast("string"), F.lit(" "))).alias(
            "label"
        ),
        F.substring_index(piece, CLOSE, -1).rlike(r"\S").alias("ends_in_text"),
    )


def _fold_chunk(state: Column, tokens: Column) -> Column:
    """Fold tokens using the top of the stack, retrying with the full stack if a tag needs it."""
    top = F.substring_index(state["stack"], OPEN, _STACK_WINDOW_SIZE)
    rest = F.substr(state["stack"].cast("binary"), F.octet_length(top) + 1).cast(
        "string"
    )
    exceeds_window = F.octet_length(top) < F.octet_length(state["stack"])
    candidate_stacks = F.array(
        F.when(exceeds_window, _join(top, _STACK_SENTINEL)), state["stack"]
    )

    def try_fold(acc: Column, stack: Column) -> Column:
        should_fold = F.isnotnull(stack) & ~acc["stack"].endswith(_STACK_SENTINEL)
        folded = F.aggregate(tokens, _parser_state(F.lit(""), stack), _process_token)
        return F.when(should_fold, folded).otherwise(acc)

    def merge_state(acc: Column) -> Column:
        full_stack = F.when(
            exceeds_window, F.replace(acc["stack"], F.lit(_STACK_SENTINEL), rest)
        )
        text = F.when(acc["text"].contains(REPAIR_MARK), REPAIR_MARK)
        text = text.otherwise(_join(state["text"], acc["text"]))
        return _parser_state(text, full_stack.otherwise(acc["stack"]))

    # Once a page needs repair, its text becomes `REPAIR_MARK` and the remaining chunks are skipped.
    folded = F.aggregate(
        candidate_stacks, _parser_state(F.lit(""), F.lit("")), try_fold, merge_state
    )
    return F.when(state["text"] == REPAIR_MARK, state).otherwise(folded)


def _process_token(state: Column, piece: Column) -> Column:
    name, label = piece["name"], piece["label"]

    def close_elements(closing_match: Column) -> Column:
        end_tags = F.substr(closing_match, F.length(name) + 1)
        is_misnested = _join(name, state["stack"]).rlike(
            _DISORDERED
        ) | closing_match.rlike(_ACTIVE_FORMATTING)
        text = _join(state["text"], end_tags, _mark_for_repair_if(is_misnested))
        return _parser_state(text, F.substr(state["stack"], F.length(end_tags) + 1))

    def insert_implied_row(current: Column) -> Column:
        text, stack = current["text"], current["stack"]
        needs_row = name.isin("td", "th") & stack.rlike(
            rf"\A{_stack_entry(f'table|{SECTIONS}')}"
        )
        with_row = _push(
            text, stack, F.lit(f"{OPEN}tr{CLOSE}"), F.lit("tr"), _join("0", label)
        )
        return F.when(needs_row, with_row).otherwise(current)

    def append_token(current: Column) -> Column:
        text, stack = current["text"], current["stack"]
        pushed = _push(text, stack, piece["text"], name, label)
        # A `select` start tag that closes another `select` is treated as its end tag.
        is_end_tag = (name == "select") & (stack != state["stack"])
        return (
            F.when(F.isnull(label), _parser_state(_join(text, piece["text"]), stack))
            .when(
                is_end_tag,
                _parser_state(
                    _join(text, F.substring_index(piece["text"], CLOSE, -1)), stack
                ),
            )
            .otherwise(pushed)
        )

    def flag_misplaced_text(current: Column) -> Column:
        is_misplaced = piece["ends_in_text"] & current["stack"].rlike(
            rf"\A{_stack_entry(TABLE_STRUCTURE)}"
        )
        flagged = _parser_state(_join(current["text"], REPAIR_MARK), current["stack"])
        return F.when(is_misplaced, flagged).otherwise(current)

    closing_match = F.regexp_extract(_join(name, state["stack"]), _ENDED, 0)
    return reduce(
        let,
        (close_elements, insert_implied_row, append_token, flag_misplaced_text),
        closing_match,
    )


def _mark_for_repair_if(condition: Column) -> Column:
    return F.when(condition, REPAIR_MARK).otherwise("")


def _push(
    text: Column, stack: Column, piece: Column, name: Column, label: Column
) -> Column:
    labelled = F.replace(piece, F.lit(CLOSE), _join(CLOSE + OPEN, label, CLOSE))
    return _parser_state(
        _join(text, labelled), _join(f"{OPEN}/", label, name, CLOSE, stack)
    )


def _join(*parts: Column | str) -> Column:
    return F.concat(*map(F.lit, parts))
