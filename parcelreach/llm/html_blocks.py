"""Split an HTML page into leaf text blocks, each with its ancestor path."""

import re
from dataclasses import dataclass
from html import unescape

CONTAINER_TAGS = (
    "body",
    "main",
    "article",
    "section",
    "div",
    "center",
    "nav",
    "header",
    "footer",
    "aside",
    "form",
)
BLOCK_TAGS = (
    *CONTAINER_TAGS,
    *"p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table caption thead tbody tfoot tr td th".split(),
    *"figure figcaption address details summary dialog menu fieldset legend hgroup hr html head".split(),
)
# Tag names and class, id or role keywords that commonly identify each page section.
CUE_KEYWORDS = {
    "content": "article main content post entry story prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toc skip",
    "header": "header masthead topbar logo hdr",
    "footer": "footer foot ftr contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side widget complementary related recommended popular trending teaser rail",
    "notice": "dialog cookie cookies consent gdpr notice alert modal popup banner disclaimer paywall",
    "advert": "ad ads adv advert adverts advertisement advertising adslot adsbygoogle sponsor sponsored promo",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment comments commentlist cmt reply replies discussion disqus respond responses",
    "extras": "share sharing social tags byline meta",
}
PATH_SLOTS = (
    *BLOCK_TAGS,
    "a",
    "span",
    "label",
    "small",
    "time",
    *(f"{section} cue" for section in CUE_KEYWORDS),
)

_SLOT_BITS = {slot: 1 << index for index, slot in enumerate(PATH_SLOTS)}
_CUE_BITS = {
    word: _SLOT_BITS[f"{section} cue"]
    for section, words in CUE_KEYWORDS.items()
    for word in words.split()
}
_CONTENT_CUE_BIT = _SLOT_BITS["content cue"]
_BLOCKS = frozenset(BLOCK_TAGS)
_CONTAINERS = frozenset([*CONTAINER_TAGS, "td"])
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "template select button svg object canvas audio video datalist".split()
)
# Open blocks that each start tag implicitly closes. Any other block tag closes an open <p> or <head>.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_MARKUP_RE = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | [!?/][^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
# Character references that may exceed Python's integer conversion limit. They are treated as invalid, like &#0;.
_OVERSIZED_CHAR_REF_RE = re.compile(r"&#[0-9]{600,};?")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """An HTML element with context inherited from its ancestors.

    ``path`` is a bitmask of the tags and cues of the element and its ancestors. ``block``, ``container`` and
    ``furniture`` are the nearest block, container and boilerplate elements.
    """

    __slots__ = (
        "block",
        "container",
        "depth",
        "furniture",
        "in_content",
        "look",
        "parent",
        "path",
        "tag",
        "unseen",
    )

    def __init__(
        self,
        tag: str,
        parent: "Element | None" = None,
        cues: int = 0,
        signature: str = "",
        hidden: bool = False,
    ):
        self.tag = tag
        self.parent = parent
        self.look = signature
        if parent is None:
            self.block = self.container = self
            self.depth = 0
            self.path = 0
            self.furniture = None
            self.in_content = False
            self.unseen = False
            return
        self.depth = parent.depth + 1
        self.path = parent.path | cues | _SLOT_BITS.get(tag, 0)
        self.unseen = hidden
        self.block = self if tag in _BLOCKS else parent.block
        self.container = self if tag in _CONTAINERS else parent.container
        self.furniture = self if cues & ~_CONTENT_CUE_BIT else parent.furniture
        self.in_content = cues == _CONTENT_CUE_BIT if cues else parent.in_content

    def is_within(self, slot: str) -> bool:
        return bool(self.path & _SLOT_BITS[slot])


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, with its outermost ``element`` and link character count (``linked``)."""

    text: str
    element: Element
    linked: int


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible text blocks of a page in document order, tolerating malformed HTML.

    Character references are decoded and whitespace is collapsed.
    """
    blocks = []
    text_buffer = []
    description_cache = {}
    open_tag_counts = {}
    current = Element("")

    def flush_block() -> None:
        if text := " ".join("".join([text for text, _ in text_buffer]).split()):
            non_blank_parts = [
                (part, element) for part, element in text_buffer if not part.isspace()
            ]
            link_chars = sum(
                [
                    len(part)
                    for part, element in non_blank_parts
                    if element.path & _SLOT_BITS["a"]
                ]
            )
            outermost = (
                non_blank_parts[0][1]
                if len(non_blank_parts) == 1
                else min([element for _, element in non_blank_parts], key=_depth)
            )
            blocks.append(Block(text, outermost, min(link_chars, len(text))))
        text_buffer.clear()

    def close_tag(tag: str) -> Element:
        element = current
        while True:
            open_tag_counts[element.tag] -= 1
            if element.tag == tag:
                return element.parent
            element = element.parent

    parts = _MARKUP_RE.split(html.removeprefix("\N{BYTE ORDER MARK}")) + [None] * 3
    for text, tag, attributes in zip(parts[::4], parts[2::4], parts[3::4]):
        if text and not current.unseen:
            text_buffer.append(
                (
                    (
                        unescape(_OVERSIZED_CHAR_REF_RE.sub("&#0;", text))
                        if "&" in text
                        else text
                    ),
                    current,
                )
            )
        if not tag:
            continue
        is_end_tag, tag = tag[0] == "/", tag.lstrip("/").lower()
        if tag in _BLOCKS and text_buffer and not current.unseen:
            flush_block()
        if tag == "br":
            text_buffer.append((" ", current))
        elif is_end_tag:
            if open_tag_counts.get(tag):
                current = close_tag(tag)
        else:
            implied_end_tags = (
                _IMPLIED_END_TAGS.get(tag, ("p", "head")) if tag in _BLOCKS else ()
            )
            while (
                current.block.tag in implied_end_tags
                and current.unseen == current.block.unseen
            ):
                current = close_tag(current.block.tag)
            if tag not in _VOID_TAGS and not (
                tag == "svg" and attributes.endswith("/")
            ):
                cache_key = tag if tag == "a" else tag + attributes
                if cache_key not in description_cache:
                    description_cache[cache_key] = _describe(
                        tag, "" if tag in ("a", "html", "body") else attributes
                    )
                cues, signature, hidden = description_cache[cache_key]
                current = Element(
                    tag, current, cues, signature, hidden or current.unseen
                )
                open_tag_counts[tag] = open_tag_counts.get(tag, 0) + 1
    flush_block()
    return blocks


def _describe(tag: str, attributes: str) -> tuple[int, str, bool]:
    """Return an element's cue bitmask, ``tag.class`` signature (used to detect repeated cards) and hidden flag."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    cues = sum(
        {
            _CUE_BITS.get(word.lower().rstrip("0123456789"), 0)
            for word in [tag, *_NAME_WORD_RE.findall(names)]
        }
    )
    hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in values
        or bool(_HIDDEN_STYLE_RE.search(values.get("style", "")))
    )
    return cues, f"{tag}.{values.get('class', '')}", hidden


def _depth(element: Element) -> int:
    return element.depth
