"""Split HTML pages into leaf text blocks and extract markup and text features for each block."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

LABEL_ATTRIBUTE = "data-main"

# HTML element categories: void (no content), raw text (content is not markup), non-text (never
# rendered as text) and inline. Every other element starts a block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var".split()
)
# Maps a start tag to the open tags it implicitly closes and the scope tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_PARAGRAPH_CHILD_TAGS = _NON_TEXT_TAGS | {"button", "label"}
_TEXT_ELEMENTS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)

# Tag names and tokens from classes, ids and roles that commonly indicate boilerplate or main
# content. These are ordinary features whose weights are learned during training.
_BOILERPLATE_HINT = re.compile(
    r"ads?|advert\w*|adsense|alert|aside|banner|breadcrumbs?|button|comments?|complementary|consent"
    r"|contentinfo|cookies?|copyright|dialog|discussion|disqus|foot|footer|form|gdpr|label|legal|login"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|rail"
    r"|recommend\w*|related|replies|reply|responses?|search|share|sharing|side|sidebar|signup|social"
    r"|sponsor\w*|subscribe|tags|teaser|toolbar|topbar|trending|widgets?"
)
_CONTENT_HINT = re.compile(r"article|body|content|entry|main|post|prose|story|text")

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``tags`` contains its own tag and those of its ancestors."""

    tag: str
    parent: "Element | None" = None
    tags: frozenset[str] = frozenset()
    names: tuple[str, ...] = ()
    hint: str = ""
    hidden: bool = False
    is_main: bool = False
    own_prose: int = 0
    marks: set[str] = field(default_factory=set)


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, with normalised whitespace."""

    element: Element
    text: str
    linked: int


class Page:
    """A page's visible text blocks in document order. Malformed HTML is parsed leniently in linear time."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self._elements = [Element("body")]
        self._current = self._elements[0]
        self._open = Counter()
        self._runs = []
        self._linked = 0
        self._in_link = False
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            closing, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if tag in _INLINE_TAGS:
                self._in_link = not closing if tag == "a" else self._in_link
            elif tag in _VOID_TAGS:
                self._add_text(" " if tag in ("br", "hr") else "")
            elif closing:
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                pos = end_match.end() if end_match else len(html)
            elif not (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
                self._begin(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()

    def features(self) -> list[list[str]]:
        """Return the feature names for each block. The label attribute is never used as a feature."""
        layout_features = self._places()
        block_features = []
        for block in self.blocks:
            text, element = block.text, block.element
            link_density_bin = (
                min(4 * block.linked // len(text), 3) if block.linked else "none"
            )
            block_features.append(
                [
                    *layout_features[element],
                    *(f"in:{tag}" for tag in element.tags),
                    *(f"name:{name}" for name in element.names),
                    f"tag:{element.tag}",
                    f"length:{min(len(text).bit_length(), 9)}",
                    f"links:{link_density_bin}",
                    f"links:{link_density_bin}:{element.tag}",
                    f"sentence:{text[-1] in '.!?…。'}",
                    f"copyright:{'©' in text}",
                    "bias",
                ]
            )
        return block_features

    def _places(self) -> dict[Element, tuple[str, ...]]:
        """Compute layout features relative to the headline, the main container and ancestors with hints.

        The main container has the most non-link text of its own, favouring headline ancestors and excluding
        boilerplate subtrees. Boilerplate hints on headline ancestors describe the page layout, so are ignored.
        """
        headline = self._weigh()
        self._mark(headline, "headline")
        in_boilerplate = {None: False}
        for element in self._elements:
            in_boilerplate[element] = in_boilerplate[element.parent] or (
                element.hint == "around" and not element.marks
            )
        candidates = [
            element
            for element in self._elements
            if element.own_prose and not in_boilerplate[element]
        ]
        main_container = max(
            candidates,
            key=lambda elem: elem.own_prose * (4 if elem.marks else 1),
            default=None,
        )
        self._mark(main_container, "core")
        states = {None: (False, "", "apart", 0)}
        for element in self._elements:
            is_around, hint, side, depth = states[element.parent]
            if element.marks:
                side = (
                    "core"
                    if element is main_container
                    else "+".join(sorted(element.marks))
                )
                depth = 0
            else:
                is_around = is_around or element.hint == "around"
                depth = depth + (element.tag not in _TEXT_ELEMENTS)
            if element.hint == "within" or not element.marks:
                hint = element.hint or hint
            states[element] = (is_around, hint, side, min(depth, 2))
        return {
            element: _layout_features(*states[element])
            for element in {b.element for b in self.blocks}
        }

    def _weigh(self) -> Element | None:
        """Add each block's non-link text length to its nearest container and return the headline, if any."""
        containers, headlines = {}, []
        for element in self._elements:
            containers[element] = (
                containers[element.parent] if element.tag in _TEXT_ELEMENTS else element
            )
        for block in self.blocks:
            element = block.element
            containers[element].own_prose += max(len(block.text) - block.linked, 0)
            if element.tag == "h1":
                in_article = not element.tags.isdisjoint({"article", "main"})
                headlines.append(
                    (
                        in_article,
                        not block.linked,
                        "header" not in element.tags,
                        element,
                    )
                )
        return (
            max(headlines, key=lambda candidate: candidate[:-1])[-1]
            if headlines
            else None
        )

    def _mark(self, element: Element | None, mark: str) -> None:
        while element:
            element.marks.add(mark)
            element = element.parent

    def _add_text(self, text: str) -> None:
        if text and not self._current.hidden:
            self._runs.append(unescape(text))
            self._linked += len(text.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._runs:
            if text := " ".join("".join(self._runs).split()):
                self.blocks.append(Block(self._current, text, self._linked))
            self._runs, self._linked = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        if self._current.tag == "p" and tag not in _PARAGRAPH_CHILD_TAGS:
            self._close("p")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            for element in self._current, self._current.parent:
                if (
                    element is None
                    or element.tag in scope_tags
                    or element.tag in tags_to_close
                ):
                    break
            if element and element.tag in tags_to_close:
                self._close(element.tag)
        if tag not in _NON_TEXT_TAGS and not self._current.hidden:
            self._end_block()
        parent = self._current
        names, hint, hidden, label = _parse_tag(tag, attributes)
        tags = (
            parent.tags
            if tag in parent.tags or len(parent.tags) > 32
            else parent.tags | {tag}
        )
        is_main = parent.is_main if label is None else label
        self._current = Element(
            tag, parent, tags, names, hint, hidden or parent.hidden, is_main
        )
        self._elements.append(self._current)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag == "p" and not self._current.hidden:
            self._end_block()
        while self._open[tag]:
            if not self._current.hidden:
                self._end_block()
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break


@lru_cache(maxsize=None)
def _layout_features(
    is_around: bool, hint: str, side: str, depth: int
) -> tuple[str, ...]:
    return (
        f"around:{is_around}",
        f"hint:{hint}",
        f"side:{side}:{depth}",
        f"place:{is_around}:{hint}:{side}:{depth}",
    )


@lru_cache(maxsize=4096)
def _parse_tag(
    tag: str, attributes: str
) -> tuple[tuple[str, ...], str, bool, bool | None]:
    """Return an element's name tokens, boilerplate or content hint, hidden flag and label."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    name_text = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = tuple(dict.fromkeys(word.lower() for word in _NAME_WORD.findall(name_text)))
    hint_patterns = ("around", _BOILERPLATE_HINT), ("within", _CONTENT_HINT)
    hints = (
        hint
        for hint, pattern in hint_patterns
        if any(map(pattern.fullmatch, (tag, *names)))
    )
    hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    label = attrs[LABEL_ATTRIBUTE] != "false" if LABEL_ATTRIBUTE in attrs else None
    return names, next(hints, ""), hidden, label
