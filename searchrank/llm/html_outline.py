"""Parse an HTML page into containers and text blocks, and score containers as main content."""

import functools
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template)(?=[\s/>]){_ATTRIBUTES_PATTERN}>(.*?)(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})(?:>|\Z)
    |[!?][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Block-level tags: article candidates, boilerplate, and tags that only start a new text block.
_CANDIDATE_TAGS = frozenset("article center div form main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FLOW_TAGS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre
    summary table tbody tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = _CANDIDATE_TAGS | _BOILERPLATE_TAGS | _HEADING_TAGS | _FLOW_TAGS
# Inline tags whose content is not prose, and tags that never go on the open-element stack.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe label object select svg video".split()
)
_UNTRACKED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class, id and role attributes that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog discussion
    foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())
# Exempt from boilerplate keywords, since their class or id often names a topic or says "header".
_TOPICAL_TAGS = _HEADING_TAGS | {"th", "thead", "tr"}

_NESTING_DECAY = 0.5
_ARTICLE_BONUS = 1.5
_HEADLINE_BONUS = 2.0
_MENU_MIN_LINKS = 3
_MENU_LINK_DENSITY = 0.8


@dataclass(frozen=True, slots=True)
class ElementInfo:
    """Element properties derived from a start tag.

    ``step`` is the element's segment of a normalised DOM path, ``furniture`` flags boilerplate,
    and ``favoured`` flags likely article content.
    """

    tag: str
    name: str
    step: str
    furniture: bool
    hidden: bool
    favoured: bool


@functools.lru_cache(maxsize=4096)
def _classify_element(
    tag: str, classes: str, identifier: str, role: str, hidden: bool
) -> ElementInfo:
    tokens = re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", f"{classes} {identifier} {role}")
    keywords = {token.lower() for token in tokens}
    # Use only the first class and mask numbers: later classes and numbers tend to be page-specific.
    name = (classes.split() or [identifier])[0]
    path_segment = (
        f"{tag}.{re.sub(r'(?<=[-_])[0-9]+|[0-9]{3,}', '*', name)}" if name else tag
    )
    has_boilerplate_keyword = tag not in _TOPICAL_TAGS and not keywords.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or has_boilerplate_keyword
    is_article_like = tag in ("article", "main") or not keywords.isdisjoint(
        _ARTICLE_KEYWORDS
    )
    return ElementInfo(
        tag, classes, path_segment, is_boilerplate, hidden, is_article_like
    )


def _parse_start_tag(tag: str, raw_attrs: str) -> ElementInfo:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(raw_attrs)
    }
    hidden = "hidden" in attrs or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", "")))
    return _classify_element(
        tag, *(attrs.get(name, "") for name in ("class", "id", "role")), hidden
    )


@dataclass(slots=True, eq=False)
class Container:
    """A block-level element. Counts include descendants; ``path_id`` is a hash of its DOM path."""

    kind: ElementInfo
    parent: "Container | None" = None
    path_id: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    furniture: bool = False
    score: float = 0.0

    @property
    def candidate(self) -> bool:
        return self.parent is None or self.kind.tag in _CANDIDATE_TAGS

    def lineage(self) -> Iterator["Container"]:
        container = self
        while container:
            yield container
            container = container.parent

    def path(self) -> str:
        return ">".join(reversed([container.kind.step for container in self.lineage()]))


@dataclass(slots=True, eq=False)
class Block:
    container: Container
    text: str
    link_chars: int


@dataclass(slots=True)
class _PageParser:
    """A lenient HTML parser that tolerates unclosed and unmatched tags."""

    containers: list[Container] = field(
        default_factory=lambda: [Container(_parse_start_tag("body", ""))]
    )
    blocks: list[Block] = field(default_factory=list)
    title: str = ""
    # Stack of open elements: (tag, container for its text, whether to skip that text).
    _open: list[tuple[str, Container, bool]] = field(default_factory=list)
    _open_tags: Counter = field(default_factory=Counter)
    _pieces: list[str] = field(default_factory=list)
    _link_chars: int = 0
    _in_link: bool = False
    _after_break: bool = False

    def read(self, source: str) -> None:
        self._open.append(("", self.containers[0], False))
        pos = 0
        for match in _MARKUP_RE.finditer(source):
            if match.start() > pos:
                self._text(source[pos : match.start()])
            pos = match.end()
            raw_text_tag, content, closing_slash, tag, raw_attrs = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
            elif raw_text_tag and raw_text_tag.lower() == "title" and not self.title:
                self.title = " ".join(_unescape_html(content).split())
        self._text(source[pos:])
        self._end_block()

    def _text(self, raw_text: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(fragment := _unescape_html(raw_text))
            self._link_chars += len(fragment.strip()) if self._in_link else 0
            self._after_break &= fragment.isspace()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._open[-1][1].kind.tag
            ) == "p" or open_tag in implied_end_tags:
                self._end(open_tag)
            _, parent, skip_text = self._open[-1]
            element = _parse_start_tag(tag, raw_attrs)
            path_id = (
                xxhash.xxh3_64_intdigest(element.step.encode(), parent.path_id) >> 1
            )
            self.containers.append(Container(element, parent, path_id))
            self._push(tag, self.containers[-1], skip_text or element.hidden)
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _UNTRACKED_TAGS and not raw_attrs.endswith(('"/', "'/", " /")):
            _, container, skip_text = self._open[-1]
            if tag == "a" and "href" in raw_attrs.lower():
                self._in_link = True
                container.links += 1
            element = _parse_start_tag(tag, raw_attrs)
            # Syntax highlighters use classes such as "comment", so ignore keywords inside <pre>.
            is_boilerplate = element.furniture and not self._open_tags["pre"]
            if skip_text or tag in _NON_TEXT_TAGS or is_boilerplate or element.hidden:
                self._push(tag, container, True)

    def _push(self, tag: str, container: Container, skip_text: bool) -> None:
        self._open.append((tag, container, skip_text))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag == "a" or tag in _CANDIDATE_TAGS or tag in _BOILERPLATE_TAGS:
            self._in_link = False
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1


def _unescape_html(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # References with thousands of digits exceed Python's int conversion limit and are invalid.
        return html.unescape(
            re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text)
        )


class PageOutline:
    """A parsed page with a content score for each container.

    The score counts characters outside links and boilerplate, halved for each nested candidate
    container in between. Containing the headline or having an article-like name boosts the score.
    """

    def __init__(self, source: str):
        parser = _PageParser()
        parser.read(source)
        self.containers = parser.containers
        self.blocks = parser.blocks
        self._title = parser.title
        self._headline = max(self._headlines(), key=self._headline_rank, default=None)
        self._mark_furniture()
        self._score()

    def _headlines(self) -> Iterator[Block]:
        return (block for block in self.blocks if block.container.kind.tag == "h1")

    def _headline_rank(self, block: Block) -> tuple[bool, bool, bool]:
        is_title_prefix = self._title.startswith(block.text)
        return (
            not block.container.parent.kind.furniture,
            not block.link_chars,
            is_title_prefix,
        )

    def _mark_furniture(self) -> None:
        root, *descendants = self.containers
        for block in self.blocks:
            block.container.chars += len(block.text)
            block.container.link_chars += block.link_chars
        for container in reversed(descendants):
            parent = container.parent
            parent.chars += container.chars
            parent.link_chars += container.link_chars
            parent.links += container.links
            is_link_dense = container.link_chars > _MENU_LINK_DENSITY * container.chars
            is_menu = (
                is_link_dense
                and container.links >= _MENU_MIN_LINKS
                and container.kind.tag != "p"
            )
            container.furniture = container.kind.furniture or is_menu
            if is_menu:
                # Exclude the menu's link text so that its ancestors are not classified as menus.
                parent.link_chars -= container.link_chars

        # An article wrapper is not boilerplate, even if it is a form or is named "with-sidebar".
        anchors = [
            container for container in descendants if container.kind.tag == "main"
        ][:1]
        anchors += [self._headline.container] if self._headline else []
        for anchor in anchors:
            for container in anchor.lineage():
                if (
                    container.candidate
                    and 2 * container.chars > root.chars + self._headline_chars
                ):
                    container.furniture = False

    @property
    def _headline_chars(self) -> int:
        return len(self._headline.text) if self._headline else 0

    def _reach(self, roots: set[Container]) -> set[Container]:
        """Return ``roots`` and their descendants, skipping boilerplate subtrees."""
        reachable = set(roots)
        for container in self.containers:
            if container.parent in reachable and not container.furniture:
                reachable.add(container)
        return reachable

    def _score(self) -> None:
        root, *descendants = self.containers
        self._clean = self._reach({root})
        for block in self.blocks:
            if block.container in self._clean:
                block.container.score += len(block.text) - block.link_chars
        headline_ancestors = (
            set(self._headline.container.lineage()) if self._headline else ()
        )
        for container in reversed(descendants):
            decay = _NESTING_DECAY if container.candidate else 1
            container.parent.score += container.score * decay
            container.score *= _ARTICLE_BONUS if container.kind.favoured else 1
            container.score *= _HEADLINE_BONUS if container in headline_ancestors else 1

    def best(self, path_id: int | None = None) -> Container | None:
        """Return the first highest-scoring candidate, optionally restricted to ``path_id``."""
        candidates = (
            container
            for container in self.containers
            if container.candidate and container in self._clean
            if path_id is None or container.path_id == path_id
        )
        return max(candidates, key=lambda container: container.score, default=None)

    def text_of(self, article: Container) -> str:
        """Return the text of ``article`` and matching siblings, along with the page headline."""
        sections = {article}
        if article.kind.name:
            siblings = (
                other for other in self._clean if other.parent is article.parent
            )
            sections.update(other for other in siblings if other.kind == article.kind)
        included = self._reach(sections)
        if self._headline and article.score:
            heading = self._headline.container
            matches_title = heading in self._clean and self._title.startswith(
                self._headline.text
            )
            if matches_title or article.parent and article in heading.lineage():
                included.add(heading)
        return "\n\n".join(
            block.text for block in self.blocks if block.container in included
        )
