"""Reference implementation of the HTML standard's tree construction for the tags used in tests.

It shares no code with the library: `html.parser` tokenizes, and every lookup is a linear scan.
"""

from html.parser import HTMLParser
from xml.dom.minidom import Document, Node
from xml.etree.ElementTree import Element, TreeBuilder

TABLE_SECTION_TAGS = ("tbody", "thead", "tfoot")
TABLE_STRUCTURE_TAGS = ("table", "tr", *TABLE_SECTION_TAGS)
SCOPE_TAGS = ("root", "table", "td", "th")
BLOCK_TAGS = (
    "div",
    "p",
    "ul",
    "li",
    "header",
    "main",
    "footer",
    "form",
    "h1",
    "table",
    "hr",
)
SPECIAL_TAGS = (*BLOCK_TAGS, *TABLE_STRUCTURE_TAGS, *SCOPE_TAGS, "button")
FORMATTING_TAGS = ("a", "b", "i")
MARKER = None


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.document = Document()
        self.stack = [self.document.createElement("root")]
        self.active = [MARKER]

    def in_scope(self, tags, boundary_tags=SCOPE_TAGS):
        for node in reversed(self.stack):
            if node.tagName in (*tags, *boundary_tags, "root"):
                return node if node.tagName in tags else None

    def close_element(self, tag, boundary_tags=SCOPE_TAGS):
        if node := self.in_scope([tag], boundary_tags):
            self.pop_to(self.stack.index(node))

    def pop_to(self, depth):
        while len(self.stack) > depth:
            if self.stack.pop().tagName in ("td", "th"):
                while self.active.pop() is not MARKER:
                    pass

    def since_marker(self):
        return self.active[len(self.active) - self.active[::-1].index(MARKER) :]

    def attach(self, node, target):
        if target.tagName in TABLE_STRUCTURE_TAGS and node.nodeName not in (
            *TABLE_STRUCTURE_TAGS,
            "td",
            "th",
        ):
            table = self.in_scope(["table"], [])
            table.parentNode.insertBefore(node, table)
        else:
            target.appendChild(node)

    def insert(self, node):
        self.attach(node, self.stack[-1])
        self.stack.append(node)
        return node

    def reconstruct(self):
        closed = []
        while self.active[-1] is not MARKER and self.active[-1] not in self.stack:
            closed.insert(0, self.active.pop())
        self.active += [self.insert(node.cloneNode(False)) for node in closed]

    def handle_starttag(self, tag, attrs):
        node = self.document.createElement(tag)
        for name, value in reversed(attrs):
            node.setAttribute(name, value or "")
        if tag in ("td", "th", "tr", *TABLE_SECTION_TAGS):
            if not self.in_scope(["table"], []):
                return
            parent_tags = (
                ["table"]
                if tag in TABLE_SECTION_TAGS
                else TABLE_SECTION_TAGS if tag == "tr" else ["tr"]
            )
            if not self.in_scope(parent_tags, ["table"]):
                self.handle_starttag(parent_tags[0], [])
            self.pop_to(self.stack.index(self.in_scope(parent_tags, ["table"])) + 1)
        elif tag in BLOCK_TAGS:
            if tag in ("li", "table"):
                self.close_element(
                    tag,
                    SCOPE_TAGS if tag == "table" else set(SPECIAL_TAGS) - {"div", "p"},
                )
            self.close_element("p", (*SCOPE_TAGS, "button"))
        elif tag not in ("script", "style"):
            if tag == "button":
                self.close_element(tag)
            for link in (
                entry for entry in self.since_marker() if tag == entry.tagName == "a"
            ):
                self.adopt("a")
                self.active = [entry for entry in self.active if entry is not link]
                self.stack = [entry for entry in self.stack if entry is not link]
            self.reconstruct()
        self.insert(node)
        if tag in FORMATTING_TAGS:
            duplicates = [
                entry
                for entry in self.since_marker()
                if _signature(entry) == _signature(node)
            ]
            if len(duplicates) >= 3:
                self.active.remove(duplicates[0])
            self.active.append(node)
        elif tag in ("td", "th"):
            self.active.append(MARKER)
        elif tag in ("br", "hr", "img", "input"):
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag in FORMATTING_TAGS:
            self.adopt(tag)
        elif tag in (*TABLE_STRUCTURE_TAGS, "td", "th"):
            self.close_element(tag, ["table"])
        elif tag in SPECIAL_TAGS:
            self.close_element(tag, (*SCOPE_TAGS, {"li": "ul", "p": "button"}.get(tag)))
        else:
            self.close_element(tag, SPECIAL_TAGS)

    def adopt(self, tag):
        if self.stack[-1].tagName == tag and self.stack[-1] not in self.active:
            return self.stack.pop()
        for _ in range(8):
            matches = [entry for entry in self.since_marker() if entry.tagName == tag]
            if not matches:
                return self.close_element(tag, SPECIAL_TAGS)
            formatting_element = matches[-1]
            if formatting_element not in self.stack:
                return self.active.remove(formatting_element)
            depth = self.stack.index(formatting_element)
            if any(entry.tagName in SCOPE_TAGS for entry in self.stack[depth:]):
                return None
            furthest_block = next(
                (
                    entry
                    for entry in self.stack[depth:]
                    if entry.tagName in SPECIAL_TAGS
                ),
                None,
            )
            if furthest_block is None:
                self.pop_to(depth)
                return self.active.remove(formatting_element)

            bookmark = formatting_element
            last_node = furthest_block
            intermediate_nodes = self.stack[
                depth + 1 : self.stack.index(furthest_block)
            ]
            for counter, node in enumerate(reversed(intermediate_nodes), 1):
                if counter > 3 and node in self.active:
                    self.active.remove(node)
                if node not in self.active:
                    self.stack.remove(node)
                    continue
                clone = node.cloneNode(False)
                self.active[self.active.index(node)] = self.stack[
                    self.stack.index(node)
                ] = clone
                bookmark = clone if last_node is furthest_block else bookmark
                clone.appendChild(last_node)
                last_node = clone
            self.attach(last_node, self.stack[depth - 1])
            clone = formatting_element.cloneNode(False)
            for child in list(furthest_block.childNodes):
                clone.appendChild(child)
            furthest_block.appendChild(clone)
            for nodes, predecessor in (
                (self.active, bookmark),
                (self.stack, furthest_block),
            ):
                nodes.insert(nodes.index(predecessor) + 1, clone)
                nodes.remove(formatting_element)

    def handle_data(self, data):
        text = self.document.createTextNode(data)
        current = self.stack[-1]
        if current.tagName in TABLE_STRUCTURE_TAGS and not data.strip(" \t\r\n"):
            current.appendChild(text)
        elif current.tagName not in ("script", "style"):
            self.reconstruct()
            self.attach(text, self.stack[-1])


def _signature(node) -> tuple:
    return node.tagName, dict(node.attributes.items())


def ends_inside(html: str) -> str | None:
    parser = _Parser()
    parser.feed(html)
    unclosed_tags = {node.tagName for node in parser.stack}
    if unclosed_tags & {"script", "style"}:
        return "script"
    if parser.rawdata.startswith("<!"):
        return "comment"
    if parser.rawdata.startswith("<") and parser.rawdata.lstrip("</")[:1].isalpha():
        return "tag"
    return next((tag for tag in ("table", "div") if tag in unclosed_tags), None)


def parse(html: str | None) -> Element:
    parser, builder = _Parser(), TreeBuilder()
    parser.feed(f"{html or ''}<!---->")

    def copy_subtree(node):
        if node.nodeType == Node.TEXT_NODE:
            return builder.data(node.data)
        builder.start(*_signature(node))
        for child in node.childNodes:
            copy_subtree(child)
        builder.end(node.tagName)

    copy_subtree(parser.stack[0])
    return builder.close()
