"""Parse HTML into a tree of block elements, with the visible text in the leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

TEXT = "#text"

# Block-level elements, elements whose content is not body text, and void elements (no end tag).
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table td th tr "
    "ul".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_ROOT_TAGS = frozenset(["body", "html"])
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s/>])[^>]*+>?(?P<raw_text>.*?)(?:</(?P=raw)[^>]*+>?|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Node:
    """An element or text node. Nodes are stored in preorder, so its descendants follow it up to index `end`.

    `names` holds the stemmed tokens of its class, id and role attributes. Only leaves have `text`, and `link_chars`
    counts the characters inside links. `controls` counts form fields and buttons, excluding those in child nodes.
    """

    tag: str
    parent: int
    names: tuple[str, ...] = ()
    text: str = ""
    link_chars: int = 0
    controls: int = 0
    end: int = 0


@dataclass(frozen=True)
class Page:
    """A page's title and nodes in document order. The root comes first; every other node has text in its subtree."""

    title: str
    nodes: list[Node]


def parse(html: str | None) -> Page:
    """Parse all of `html` in linear time, tolerating malformed markup. Null input returns an empty page.

    Character references are decoded and whitespace within a block is collapsed. A line break ends a block.
    Text in scripts, styles, comments, form controls, their labels and hidden elements is skipped.
    """
    html = html or ""
    builder = _TreeBuilder()
    title = ""
    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        raw_tag, raw_text, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() in _FORM_CONTROL_TAGS:
            builder.add_control()
        elif raw_tag and raw_tag.lower() == "title":
            title = title or " ".join(_decode_entities(raw_text).split())
    builder.add_text(html[position:])
    return Page(title, builder.finish())


def _decode_entities(text: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Builds the tree using a stack of open elements as (tag, node index) pairs. Skipped elements have index None."""

    def __init__(self):
        self.nodes = [Node("body", -1)]
        self.open: list[tuple[str, int | None]] = [("", 0)]
        self.open_tags = Counter()
        self.link_depth = 0
        self.run, self.run_link_chars = [], 0

    def add_text(self, text: str) -> None:
        if self.open[-1][1] is not None:
            self.run.append(_decode_entities(text))
            if self.link_depth:
                self.run_link_chars += len(self.run[-1].strip())

    def add_control(self) -> None:
        if (parent := self.open[-1][1]) is not None:
            self.nodes[parent].controls += 1

    def start(self, tag: str, attribute_text: str) -> None:
        is_block = tag in _BLOCK_TAGS or "-" in tag
        if is_block or tag in ("br", "hr"):
            self._end_run()
        while is_block and (
            self.open[-1][0] == "p"
            or self.open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        parent = self.open[-1][1]
        if tag in _FORM_CONTROL_TAGS:
            self.add_control()
        if (
            tag in _VOID_TAGS
            or tag in _ROOT_TAGS
            or (tag in _SKIPPED_TAGS or parent is None)
            and attribute_text.endswith("/")
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        if (
            parent is None
            or tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            self._open(tag, None)
        elif is_block:
            words = _NAME_WORD.findall(
                " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
            )
            self._open(tag, len(self.nodes))
            self.nodes.append(
                Node(
                    tag,
                    parent,
                    tuple(word.lower().removesuffix("s")[:6] for word in words),
                )
            )
        elif tag == "a" and "href" in attributes:
            self.link_depth = len(self.open)

    def end(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "a":
            self.link_depth = 0
        elif tag == "p":
            self._end_run()

    def finish(self) -> list[Node]:
        while len(self.open) > 1:
            self._close()
        self._end_run()
        self.nodes[0].end = len(self.nodes)
        return self.nodes

    def _open(self, tag: str, node_index: int | None) -> None:
        self.open.append((tag, node_index))
        self.open_tags[tag] += 1

    def _close(self) -> str:
        """Close the innermost element. Drop it if empty, or collapse it into a leaf if it has a single text node."""
        self._end_run()
        tag, index = self.open.pop()
        self.open_tags[tag] -= 1
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        if index is not None:
            node = self.nodes[index]
            if len(self.nodes) == index + 1:
                self.nodes[node.parent].controls += self.nodes.pop().controls
            elif len(self.nodes) == index + 2 and self.nodes[-1].tag == TEXT:
                text_node = self.nodes.pop()
                node.text, node.link_chars = text_node.text, text_node.link_chars
            node.end = len(self.nodes)
        return tag

    def _end_run(self) -> None:
        parent = self.open[-1][1]
        if parent is None or not self.run:
            return
        if text := " ".join("".join(self.run).split()):
            link_chars = min(self.run_link_chars, len(text))
            self.nodes.append(
                Node(
                    TEXT,
                    parent,
                    text=text,
                    link_chars=link_chars,
                    end=len(self.nodes) + 1,
                )
            )
        self.run, self.run_link_chars = [], 0
