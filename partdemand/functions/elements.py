r"""The classes of elements in the HTML standard, as patterns, and how a read page is written.

In a read page the brackets of real tags are \x02 and \x03, so a `<` in a text, an attribute or a
script cannot be taken for one.
"""

OPEN, CLOSE = "\x02", "\x03"
NAME_END = r"[\s/\x03]"

# A browser drops U+0000, so it is free to escape the brackets' stand-ins where a page has them as
# text, and quotes that were written as entities.
ESCAPES = {OPEN: "\x00o", CLOSE: "\x00c", '"': "\x00d", "'": "\x00s"}

# Left in a page wherever a browser would do more than the JVM's expressions can follow.
REPAIR_MARK = f"{OPEN}?{CLOSE}"

# The tags that frame a page nest nothing, like the void elements.
DOCUMENT_STRUCTURE = "html|head|body"
VOID = f"area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr|{DOCUMENT_STRUCTURE}"
# Their content is no markup and is not shown. That of `script` is not either.
HIDDEN_TEXT = "iframe|noembed|noframes|noscript|style"
FORMATTING = "a|b|big|code|em|font|i|nobr|s|small|strike|strong|tt|u"

SECTIONS = "tbody|tfoot|thead"
# The parts of a table that hold only other parts.
TABLE_STRUCTURE = f"colgroup|table|tr|{SECTIONS}"
TABLE_PARTS = f"caption|td|th|{TABLE_STRUCTURE}"
# Formatting neither enters nor leaves these.
MARKERS = "applet|caption|marquee|object|td|template|th"
SCOPES = f"select|table|{MARKERS}"

HEADINGS = "h1|h2|h3|h4|h5|h6"
CONTAINERS = (
    "article|aside|blockquote|center|dd|details|dialog|dir|dl|dt|fieldset|figcaption|figure|"
    "footer|form|header|hgroup|li|listing|main|menu|nav|ol|pre|search|section|summary|ul|"
    f"{HEADINGS}"
)
ENDS_PARAGRAPH = f"address|div|hr|p|plaintext|table|xmp|{CONTAINERS}"
LIST_ITEM_BOUNDARIES = f"{CONTAINERS}|{TABLE_PARTS}|{MARKERS}|button|select"
SPECIAL = f"address|div|p|{LIST_ITEM_BOUNDARIES}"

# The parts of an SVG drawing. Only their text is kept, directly in the `svg` element.
SHAPES = (
    "circle|clippath|defs|ellipse|g|image|line|lineargradient|mask|path|polygon|polyline|"
    "radialgradient|rect|stop|symbol|text|tspan|use"
)
SHAPE_LABELS = "desc|title"
