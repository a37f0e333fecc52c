"""Parse HTML pages into block-level DOM trees, stored as flat lists of nodes in document order."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, which start a new line. All others, including html, head and body, only contribute their text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select".split())
# Elements whose content is not rendered as page text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !(?=--).*?(?:-->|\Z)
           | [!?][^>]*>?
           | (script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the largest code point.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:[^"']|"[^"]*+"|'[^']*+')*?\s(?:hidden(?![\w-])|style\s*=\s*["'][^"']*display\s*:\s*none)"""
)


class DomForest:
    """The DOM trees of a batch of pages. Node ``i``'s subtree spans ``i`` to ``ends[i] - 1``; a root's parent is -1.

    Inner nodes are block elements. Leaves tagged :data:`TEXT_TAG` are the text runs between block boundaries, with
    entities decoded and whitespace collapsed. Parsing accepts malformed markup and runs in linear time.
    """

    def __init__(self, pages: Iterable[str]):
        self.roots = []
        self.parents = []
        self.ends = []
        self.tags = []
        self.attributes = []
        self.texts = []
        self.link_chars = []
        self.controls = []
        for html in pages:
            self.roots.append(len(self.tags))
            _PageParser(self).read(html)

    def add(
        self,
        parent: int,
        tag: str,
        attributes: str,
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        """Append a node that has no descendants yet, and return its index."""
        self.parents.append(parent)
        self.tags.append(tag)
        self.ends.append(len(self.tags))
        self.attributes.append(attributes)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.controls.append(0)
        return len(self.tags) - 1


class _PageParser:
    def __init__(self, forest: DomForest):
        self.forest = forest
        self.open_nodes = [forest.add(-1, "", "")]
        self.open_tags = Counter()
        self.unseen_tag = ""
        self.unseen_depth = 0
        self.unseen_blocks = Counter()
        self.in_link = False
        # Buffer for the current text run, and the attributes of the inline elements that wrap all of it.
        self.pieces = []
        self.link_chars = 0
        self.wrappers = ""
        self.wrappers_closed = False

    def read(self, html: str) -> None:
        parts = _MARKUP_PATTERN.split(
            html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        )
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._text(text)
            if tag and self.unseen_depth:
                self._unseen(tag.lower(), closing_slash)
            elif closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._text(parts[-1])
        while self.open_nodes:
            self._close()

    def _text(self, raw: str) -> None:
        is_blank = not raw or raw.isspace()
        if not self.unseen_depth and (self.pieces or not is_blank):
            self.pieces.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self.link_chars += len(raw.strip()) if self.in_link else 0
            if self.wrappers_closed and not is_blank:
                self.wrappers = ""

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.forest.controls[self.open_nodes[-1]] += 1
        if tag in _VOID_TAGS:
            if tag == "br":
                self._text(" ")
            elif tag == "hr":
                self._end_run()
        elif tag in _NON_TEXT_TAGS or (
            ("hidden" in attributes or "none" in attributes)
            and _is_hidden(tag, attributes)
        ):
            self.unseen_tag, self.unseen_depth = tag, int(not attributes.endswith("/"))
            self.unseen_blocks = Counter()
        elif tag in _BLOCK_TAGS:
            self._end_run()
            while (
                innermost := self.forest.tags[self.open_nodes[-1]]
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self.open_nodes.append(
                self.forest.add(self.open_nodes[-1], tag, attributes)
            )
            self.open_tags[tag] += 1
        elif tag not in ("html", "body"):
            self.in_link = "href" in attributes.lower() if tag == "a" else self.in_link
            self.wrappers = self.wrappers or ("" if self.pieces else attributes)

    def _end_tag(self, tag: str) -> None:
        if tag not in _BLOCK_TAGS:
            self.in_link &= tag != "a"
            self.wrappers_closed = True
        elif self.open_tags[tag]:
            while self._close() != tag:
                pass
        else:
            self._end_run()

    def _unseen(self, tag: str, closing_slash: str) -> None:
        """Handle a tag inside a hidden or non-text element, which ends at its own end tag or an enclosing block's."""
        depth_delta = -1 if closing_slash else 1
        self.unseen_blocks[tag] += depth_delta
        if tag == self.unseen_tag:
            self.unseen_depth += depth_delta
        elif self.unseen_blocks[tag] < 0 and self.open_tags[tag]:
            self.unseen_depth = 0
            self._end_tag(tag)

    def _close(self) -> str:
        self._end_run()
        node = self.open_nodes.pop()
        tag = self.forest.tags[node]
        self.forest.ends[node] = len(self.forest.tags)
        self.open_tags[tag] -= 1
        self.in_link = False
        return tag

    def _end_run(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.forest.add(
                self.open_nodes[-1],
                TEXT_TAG,
                self.wrappers,
                text,
                min(self.link_chars, len(text)),
            )
        self.pieces, self.link_chars, self.wrappers, self.wrappers_closed = (
            [],
            0,
            "",
            False,
        )


def _is_hidden(tag: str, attributes: str) -> bool:
    """Return whether an element is hidden. ``html`` and ``body`` are exempt, as scripts unhide them after loading."""
    return tag not in ("html", "body") and bool(
        _HIDDEN_ATTRIBUTE_PATTERN.match(attributes)
    )
