"""A small HTML element tree for reading captured pages inside Spark tasks.

Pages are parsed with the standard library's ``html.parser`` tokenizer and
assembled with the same recovery rules a lenient HTML reader uses:

* an end tag closes the most recent open element with that name and every
  element opened after it; an end tag with no open match is ignored, so an
  unclosed element extends to the end of its parent;
* void elements (``br``, ``img``, ``input``, ...) never hold content;
* comments, doctypes and processing instructions are not elements and carry
  no text; text inside ``script``, ``style`` and ``template`` is kept out of
  element text;
* character references are decoded in text and attribute values.

Selectors are a tag plus at most one attribute.  For ``class`` a one-word
value matches any class token and a multi-word value must equal the whole
(whitespace-normalised) attribute; other attributes compare exactly.

This module is plain Python and is only called per page from Arrow batches.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
HIDDEN_TEXT_TAGS = frozenset(("script", "style", "template"))


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    # ---- searching -------------------------------------------------
    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def find_all(self, tag, attr=None, value=None):
        return [e for e in self.iter() if e.matches(tag, attr, value)]

    def find(self, tag, attr=None, value=None):
        for e in self.iter():
            if e.matches(tag, attr, value):
                return e
        return None

    def matches(self, tag, attr=None, value=None) -> bool:
        if tag is not None and self.tag != tag:
            return False
        if attr is None:
            return True
        have = self.attrs.get(attr)
        if have is None:
            return False
        if attr == "class":
            tokens = have.split()
            return value in tokens or " ".join(tokens) == value
        return have == value

    def classes(self):
        have = self.attrs.get("class")
        return None if have is None else have.split()

    # ---- text ------------------------------------------------------
    @property
    def text(self) -> str:
        parts: list[str] = []
        _collect_text(self, parts)
        return "".join(parts)


class _Text(str):
    """A run of visible text."""

    __slots__ = ()


class _HiddenText(str):
    """Text inside script, style or template: kept in the tree, not in text."""

    __slots__ = ()


def _collect_text(node: Element, parts: list) -> None:
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, Element):
                stack.append(iter(child.children))
                break
            if isinstance(child, _Text):
                parts.append(child)
        else:
            stack.pop()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.stack.append(element)

    def handle_startendtag(self, tag, attrs):
        element = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(element)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if not data:
            return
        top = self.stack[-1]
        hidden = any(e.tag in HIDDEN_TEXT_TAGS for e in self.stack[1:])
        top.children.append(_HiddenText(data) if hidden else _Text(data))


def parse(html: str | None) -> Element:
    """Parse a page into an element tree rooted at a document node."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def page_text(html: str | None) -> str | None:
    """Visible text of a whole page: tags removed, entities decoded."""
    if html is None:
        return None
    if "<" not in html and "&" not in html:
        return html
    return parse(html).text


# ---- field extraction ------------------------------------------------
#
# A field is (name, selector, mode, arg) where selector is (tag, attr, value).
# Modes (all read the first match unless noted):
#   text         element text, None when absent
#   span_text    text of the first span inside the match, None when either is absent
#   attr         attribute ``arg`` of the match
#   child_attr   attribute arg[1] of the first descendant with tag arg[0]
#   span_classes class tokens of the first span inside the match (list or None)
#   has_span     the match exists and holds a span
#   exists       a match exists
#   count        number of matches
#   all_text     texts of every match, in document order
#   all_attr     attribute ``arg`` of every match, in document order


def _field(scope: Element, sel, mode, arg):
    tag, attr, value = sel
    if mode == "count":
        return len(scope.find_all(tag, attr, value))
    if mode == "all_text":
        return [e.text for e in scope.find_all(tag, attr, value)]
    if mode == "all_attr":
        return [e.attrs.get(arg) for e in scope.find_all(tag, attr, value)]
    hit = scope.find(tag, attr, value)
    if mode == "exists":
        return hit is not None
    if hit is None:
        return False if mode == "has_span" else None
    if mode == "text":
        return hit.text
    if mode == "attr":
        return hit.attrs.get(arg)
    if mode == "child_attr":
        child = hit.find(arg[0])
        return None if child is None else child.attrs.get(arg[1])
    span = hit.find("span")
    if mode == "has_span":
        return span is not None
    if span is None:
        return None
    if mode == "span_text":
        return span.text
    if mode == "span_classes":
        return span.classes()
    raise ValueError(f"unknown field mode {mode!r}")


def extract(html: str | None, fields, blocks=None) -> dict:
    """Read page-level fields and, optionally, repeated blocks in one parse.

    ``blocks`` is (name, selector, block_fields); each match becomes a dict
    of its fields, in document order, under ``name``.
    """
    root = parse(html)
    out = {name: _field(root, sel, mode, arg) for name, sel, mode, arg in fields}
    if blocks is not None:
        name, (tag, attr, value), block_fields = blocks
        out[name] = [
            {fname: _field(block, sel, mode, arg) for fname, sel, mode, arg in block_fields}
            for block in root.find_all(tag, attr, value)
        ]
    return out
