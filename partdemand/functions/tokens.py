"""Tokenize HTML into tags and text, following the HTML standard's tokenizer states.

The first pass marks tag brackets and skips comments, scripts and other raw text. SVG and template
elements change what counts as a tag, so pages that contain them get additional passes. A token
left unterminated at the end of a page is emitted as a final tag whose name begins with `<`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from partdemand.functions.common import let, replaced
from partdemand.functions.elements import (
    CLOSE,
    ESCAPES,
    HIDDEN_TEXT,
    NAME_END,
    OPEN,
    REPAIR_MARK,
    SHAPE_LABELS,
    SHAPES,
)
from partdemand.functions.entities import decode_entities

# These patterns behave identically in Java and Python, and `tree_repair` also uses them.
ATTRIBUTE = r"""[\s/]*[^\s/=\x03]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s\x03]*))?"""
SELF_CLOSING = rf"(?:{ATTRIBUTE})*+[\s/]*/"
REST_OF_TAG = r"""(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*+"""
COMMENT = r"!--(?:-?>|.*?--!?>)|(?!!--|/[a-z])[!?/][^>]*+>"

# Between `<!--` and `-->`, a script may contain a nested script, whose end tag does not close the
# outer one.
_SCRIPT_START = r"<script[\s/>]"
_SCRIPT_END = r"</script[\s/>]"
_ESCAPED_TEXT = rf"[^<-]++|(?!-->|{_SCRIPT_END})[<-]"
_INNER_SCRIPT = rf"{_SCRIPT_START}(?:{_ESCAPED_TEXT})*+(?:{_SCRIPT_END})?"
SCRIPT_TEXT = (
    rf"(?:[^<]++|<!(?=--)(?:{_INNER_SCRIPT}|{_ESCAPED_TEXT})*+|(?!{_SCRIPT_END})<)*+"
)


def raw_text(name: str) -> str:
    """Build a pattern for the raw text up to the end tag, which may have attributes or a slash."""
    return rf"(?:[^<]++|<(?!/{name}[\s/>]))*+"


_AFTER_NAME = rf"(?=[\s/>]){REST_OF_TAG}>"
_RAW = f"script|textarea|{HIDDEN_TEXT}"
_UNFINISHED = rf"<(?:(?:{_RAW})(?={_AFTER_NAME})|!doctype|[!?a-z]|/.)"
# Group 1 captures a tag, group 3 textarea content, and group 4 the start of an unterminated token.
_SOURCE_TAG = (
    rf"(?is)<(?:(?!(?:{_RAW})[\s/>])(/?[a-z]{REST_OF_TAG})>"
    rf"|{COMMENT}"
    rf"|script{_AFTER_NAME}{SCRIPT_TEXT}</script{_AFTER_NAME}"
    rf"|({HIDDEN_TEXT}){_AFTER_NAME}" + raw_text(r"\2") + rf"</\2{_AFTER_NAME}"
    rf"|textarea{_AFTER_NAME}\n?({raw_text('textarea')})</textarea{_AFTER_NAME}"
    rf"|(?<=(?=({_UNFINISHED}))<).*)"
)

_REST = rf"(?={NAME_END})[^\x03]*+\x03"
_TEXT = r"[^\x02]*+"
_IS_SELF_CLOSING = rf"(?={SELF_CLOSING}\x03)"
_LABEL = rf"(?<label>{SHAPE_LABELS})(?:{_IS_SELF_CLOSING}|(?={_REST}{_TEXT}\x02/\k<label>\x03))"
_SHAPE_TAG = rf"\x02(?:/?(?:{SHAPES})|/(?:{SHAPE_LABELS})|{_LABEL}){_REST}"
# Each match starts at an `svg` tag or at the end of the previous match, and consumes one shape tag.
_NEXT_SHAPE = rf"(?i)((?:\x02svg{_REST}|\G(?!\A)){_TEXT}){_SHAPE_TAG}"

_PLAIN_SVG = rf"svg(?!{_IS_SELF_CLOSING}){_REST}{_TEXT}\x02/svg\x03"
# Tags after which the first pass may have been in the wrong tokenizer state.
_NEEDS_REPAIR = (
    rf"\x02(?!{_PLAIN_SVG}|title{_REST}{_TEXT}\x02/title\x03)"
    rf"(?:math|plaintext|svg|template|title|xmp|<(?!style)(?:textarea|{HIDDEN_TEXT})){_REST}"
)
_HAS_OTHER_STATES = r"(?i)\x02(?:math|plaintext|svg|template|title|xmp|<)"
# Templates nested deeper than this are left to the repair step.
_TEMPLATE_DEPTH = 3


def _template_pattern(depth: int = _TEMPLATE_DEPTH) -> str:
    inner = f"|{_template_pattern(depth - 1)}" if depth > 1 else ""
    other_tag = rf"(?!{_NEEDS_REPAIR}|\x02/template{NAME_END})\x02"
    return rf"\x02template{_REST}(?:[^\x02]++|{other_tag}{inner})*+\x02/template{_REST}"


def mark_tags(html: Column) -> Column:
    """Mark a page's tag brackets, decode its entities and remove non-rendered content."""
    replacements = [
        ("\x00", ""),
        *((bracket, ESCAPES[bracket]) for bracket in (OPEN, CLOSE)),
    ]
    marked_html = F.regexp_replace(
        replaced(html, replacements), _SOURCE_TAG, f"{OPEN}$1$4{CLOSE}$3"
    )

    def postprocess(page: Column) -> Column:
        without_shapes = F.regexp_replace(page, _NEXT_SHAPE, "$1")
        without_templates = F.regexp_replace(
            without_shapes, f"(?i){_template_pattern()}", OPEN + CLOSE
        )
        flagged = F.regexp_replace(
            without_templates, f"(?i){_NEEDS_REPAIR}", REPAIR_MARK
        )
        return F.when(page.rlike(_HAS_OTHER_STATES), flagged).otherwise(page)

    return decode_entities(
        let(marked_html, postprocess), ESCAPES, in_tag=r"[^\x02\x03]*+\x03"
    )


def unfinished_token(page: Column) -> Column:
    """Classify a marked page's unterminated token: 'script' (or style), 'tag', 'comment' or null."""
    return let(
        F.substring_index(page, OPEN, -1),
        lambda last_token: F.when(
            last_token.rlike(r"(?i)\A<(?:script|style)"), "script"
        )
        .when(last_token.rlike(r"(?i)\A</?[a-z]"), "tag")
        .when(last_token.rlike(r"(?i)\A<(?!!doctype)"), "comment"),
    )
