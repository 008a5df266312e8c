"""Parse a web page into leaf blocks: the runs of text between block-level tags, each with its ancestors."""

import html
import re
from dataclasses import dataclass, field

# Element categories, based on the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NO_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps each start tag to the elements it implicitly closes. Container tags limit the scope of that closing.
IMPLIED_END_TAGS = {
    tag: group
    for group in (("li",), ("dd", "dt"), ("td", "th"), ("tr",))
    for tag in group
}
CONTAINER_TAGS = ("dl", "menu", "ol", "table", "ul")

# Inline ads do not form blocks that can be labelled, so inline elements with these class tokens are treated as hidden.
ADVERT_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts sponsored".split()
)

# Matches a comment, declaration or tag. Unterminated markup matches to the end of the input to avoid rescanning.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes, which describe an element's contents or topic rather than its role.
_MODIFIER_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Element:
    """A parsed HTML element.

    `label` joins its class, id, role and itemprop values. `id_names` holds the tokens of the id, and `names` the
    tokens of the other three. `box` is the nearest block-level ancestor.
    """

    tag: str
    parent: "Element | None" = None
    box: "Element | None" = None
    names: list[str] = field(default_factory=list)
    is_hidden: bool = False
    is_link: bool = False
    label: str = ""
    id_names: list[str] = field(default_factory=list)


@dataclass
class Block:
    """A text block. `element` is the innermost element containing all its text; `box` the innermost block-level one."""

    text: str
    link_characters: int
    element: Element
    box: Element


class Page:
    """A parsed page with its `title`, its `elements` in document order and its `blocks` of visible text.

    Parsing accepts any string: unmatched end tags are ignored, and missing ones are inferred.
    """

    def __init__(self, source: str):
        self.title = ""
        self.elements = [Element("html")]
        self.blocks = []
        self._open = list(self.elements)
        self._depths = {}
        self._pieces = []
        position = 0
        while markup := _MARKUP_PATTERN.search(source, position):
            self._add_text(source[position : markup.start()])
            (slash, tag, attributes), position = markup.groups(""), markup.end()
            tag = tag.lower()
            if tag == "br":
                self._add_text(" ")
            elif slash:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).start()
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _unescape_html(source[markup.end() : position]).split()
                    )
            elif tag:
                self._start(tag, attributes)
        self._add_text(source[position:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end("p")
        elif tag == "a":
            self._end("a")
        if tag in IMPLIED_END_TAGS:
            sibling_depth = max(map(self._depth, IMPLIED_END_TAGS[tag]))
            if sibling_depth and sibling_depth > max(map(self._depth, CONTAINER_TAGS)):
                self._close_from(sibling_depth)
        if tag in VOID_TAGS or tag == "head" or attributes.endswith("/") and tag != "a":
            return
        parent = self._open[-1]
        block_ancestor = parent if parent.tag in BLOCK_TAGS else parent.box
        element = Element(
            tag,
            parent,
            block_ancestor,
            [],
            parent.is_hidden or tag in NO_PROSE_TAGS,
            parent.is_link,
        )
        if attributes:
            values = {
                name.lower(): value
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            element.label = " ".join(
                values[name]
                for name in ("class", "id", "role", "itemprop")
                if name in values
            )
            element.names = tokenize_names(
                " ".join(values.get(name, "") for name in ("class", "role", "itemprop"))
            )
            element.id_names = tokenize_names(values.get("id", ""))
            element.is_hidden |= tag not in BLOCK_TAGS and not ADVERT_NAMES.isdisjoint(
                element.names
            )
            element.is_link |= tag == "a" and "href" in values
            if tag not in ("html", "body"):
                element.is_hidden |= "hidden" in values or bool(
                    _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
                )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)
        self.elements.append(element)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if depth := self._depth(tag):
            self._close_from(depth)

    def _depth(self, tag: str) -> int:
        """Return the stack depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in BLOCK_TAGS:
                self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_hidden:
            self._pieces.append((_unescape_html(raw_text), self._open[-1]))

    def _end_block(self) -> None:
        if not self._pieces:
            return
        parents = [element for fragment, element in self._pieces if fragment.strip()]
        if parents:
            block_ancestor = (
                parents[0] if parents[0].tag in BLOCK_TAGS else parents[0].box
            )
            text = " ".join("".join(fragment for fragment, _ in self._pieces).split())
            link_characters = sum(
                len(" ".join(fragment.split()))
                for fragment, element in self._pieces
                if element.is_link
            )
            self.blocks.append(
                Block(
                    text,
                    link_characters,
                    parents[0] if len(set(parents)) == 1 else block_ancestor,
                    block_ancestor,
                )
            )
        self._pieces = []


def tokenize_names(names: str) -> list[str]:
    return [
        token.lower()
        for token in _NAME_PART_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
    ]


def _unescape_html(raw_text: str) -> str:
    """Decode character references. Overlong numeric ones are truncated to stay within Python's int parsing limit."""
    return (
        html.unescape(_OVERLONG_REFERENCE_PATTERN.sub(r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )
