"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from html import unescape

TEXT = "#text"
_BLOCK_TAGS = set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table td th tr ul
    """.split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_BREAK_TAGS = {"br", "hr"}
_CLICKABLE_TAGS = {"a", "label"}
_PARAGRAPH_TAGS = {"p", "li", "dt", "dd", "pre", *_HEADING_TAGS}
_WRAPPER_TAGS = {"ins", "small", "span"}
_FORM_CONTROL_TAGS = {"button", "input", "select", "textarea"}
# Elements whose content is not page text, and the end tag pattern for each.
_OPAQUE_TAGS = "audio button canvas iframe noscript object script select style svg template textarea title video"
_OPAQUE_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in _OPAQUE_TAGS.split()
}
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    (*_HEADING_TAGS, "p"), _HEADING_TAGS
)
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed any code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# (parent index, depth, tag, attributes or leaf text, clickable character count)
Node = tuple[int, int, str, str, int]


def parse(html: str) -> tuple[list[Node], list[int]]:
    """Return a page's nodes in document order, root first, and the indices of nodes containing a form control.

    Character references are decoded and whitespace is collapsed. Block tags, ``<br>`` and ``<hr>`` end a text
    block. Other tags are dropped unless they have attributes and wrap an entire block outside any paragraph.
    Missing end tags are inferred, and unmatched ones close no element. A leading byte order mark is stripped,
    and numeric references outside the Unicode range decode to U+FFFD.
    """
    html = _LONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff"))
    builder = _TreeBuilder()
    unclosed_tags = set()
    position = 0
    while position < len(html):
        match = _MARKUP.search(html, position)
        start, end = match.span() if match else (len(html), len(html))
        if start > position:
            builder.add_text(unescape(html[position:start]))
        position = end
        if not match or not match[2]:
            continue
        tag, attributes = match[2].lower(), match[3]
        if match[1]:
            builder.end_tag(tag)
            continue
        builder.start_tag(tag, attributes)
        if (
            tag in _OPAQUE_END_PATTERNS
            and tag not in unclosed_tags
            and not attributes.endswith("/")
        ):
            if end_match := _OPAQUE_END_PATTERNS[tag].search(html, position):
                position = end_match.start()
            elif tag in ("script", "style"):
                break
            else:
                unclosed_tags.add(tag)
    builder.end_text()
    return builder.nodes, builder.with_controls


class _TreeBuilder:
    """Incrementally builds a page's node tree during parsing."""

    def __init__(self):
        self.nodes: list[Node] = [(0, 0, "body", "", 0)]
        self.with_controls: list[int] = []
        self._path, self._open_tags = [0], Counter()
        self._parts, self._clickable_parts = [], []
        # Depth of the open link, or 0 if there is none. An unclosed link ends with its parent element.
        self._link_depth = 0
        # Tag and attributes of the inline element wrapping all of the current block's text so far.
        self._wrapper, self._wrapper_ended = None, False

    def add_text(self, text: str) -> None:
        if text.isspace() and not self._parts:
            return
        self._parts.append(text)
        if self._link_depth:
            self._clickable_parts.append(text)
        if self._wrapper_ended and not text.isspace():
            self._wrapper = None

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self.end_text()
        elif tag in _BLOCK_TAGS or "-" in tag:
            self.end_text()
            while (
                current_tag := self._innermost()
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._open(tag, attributes)
        elif tag in _CLICKABLE_TAGS:
            self._link_depth = (
                len(self._path) if tag != "a" or "href" in attributes.lower() else 0
            )
        elif tag in _FORM_CONTROL_TAGS:
            self.with_controls.append(self._path[-1])
        elif tag in _WRAPPER_TAGS and attributes and not (self._parts or self._wrapper):
            self._wrapper, self._wrapper_ended = (tag, attributes), False

    def end_tag(self, tag: str) -> None:
        if tag in _BREAK_TAGS or tag in _BLOCK_TAGS or "-" in tag:
            self.end_text()
            while self._open_tags[tag] and self._close() != tag:
                pass
        elif tag in _CLICKABLE_TAGS:
            self._link_depth = 0
        elif self._wrapper and tag == self._wrapper[0]:
            self._wrapper, self._wrapper_ended = (
                self._wrapper if self._parts else None
            ), True

    def end_text(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            is_wrapped = self._wrapper and self._innermost() not in _PARAGRAPH_TAGS
            if is_wrapped:
                self._open(*self._wrapper)
            clickable_length = len(" ".join("".join(self._clickable_parts).split()))
            self.nodes.append(
                (self._path[-1], len(self._path), TEXT, text, clickable_length)
            )
            if is_wrapped:
                self._close()
        self._parts, self._clickable_parts, self._wrapper = [], [], None

    def _innermost(self) -> str:
        return self.nodes[self._path[-1]][2]

    def _open(self, tag: str, attributes: str) -> None:
        self.nodes.append((self._path[-1], len(self._path), tag, attributes, 0))
        self._path.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag = self.nodes[self._path.pop()][2]
        self._open_tags[tag] -= 1
        if len(self._path) < self._link_depth:
            self._link_depth = 0
        return tag
