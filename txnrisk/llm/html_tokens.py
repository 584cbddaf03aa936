"""Tokenize an HTML page into a flat sequence of tags and text runs, each with a kind that determines its weight."""

import re
from collections import Counter
from collections.abc import Collection
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from itertools import chain, compress
from typing import NamedTuple

# HTML elements grouped by their role in a page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
LIST_TAGS = frozenset(
    "caption dd dl dt figcaption figure li ol table tbody td tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset("article div main section td".split())
OTHER_BLOCK_TAGS = frozenset(
    "address body center details fieldset head hgroup hr html summary".split()
)
PAGE_LEVEL_TAGS = frozenset("body html main".split())
BLOCK_TAGS = (
    BOILERPLATE_TAGS | PROSE_TAGS | LIST_TAGS | CONTAINER_TAGS | OTHER_BLOCK_TAGS
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply share sidebar signup social"
    " sponsor sponsored subscribe widget".split()
)

# Keywords indicating that a class name describes the surrounding layout or the topic, not the element itself.
QUALIFIERS = frozenset("category has no tag with without".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
MASTHEAD_WORDS = frozenset("banner header masthead".split())

# Generic suffixes that do not change the meaning of a name, such as "list" in "comment-list".
PART_WORDS = frozenset(
    "area articles bar block body bottom box button buttons column container content icons inner item items left"
    " link links list main outer panel posts right row section slot text top unit wrap wrapper".split()
)

# Elements treated as navigation when most of their words are link text.
LINK_CONTAINER_TAGS = frozenset("div dl ol section ul".split())

# Word count multiplier for article elements and containers with a headline.
MARKED_BONUS = 3

# Per-word weights for scoring containers when selecting the main content.
CORE_WEIGHTS = {"word": 1, "hinted word": 0.25}

Attributes = list[tuple[str, str | None]]


class Token(NamedTuple):
    """A text run (``kind`` is word, link word or hinted word) or a tag (block, inline, link, hinted or furniture).

    "furniture" marks boilerplate; "hinted" marks an element whose name only suggests boilerplate.
    ``place`` is the tag of the nearest block element. ``container`` is the 1-based index of the nearest
    enclosing element in ``CONTAINER_TAGS``, or 0 if there is none.
    """

    kind: str
    place: str
    container: int
    text: str = ""
    n_words: int = 0
    ends_block: bool = False


class Container(NamedTuple):
    tag: str
    parent: int


class Page(NamedTuple):
    """A tokenized page. ``doubtful`` holds the (start, stop) token ranges of hinted or link-heavy elements."""

    tokens: list[Token]
    containers: list[Container]
    doubtful: list[tuple[int, int]]

    def wordiest_container(self) -> int:
        """Return the first container with the most direct non-link words. Articles and headlines get a bonus."""
        boosted = {token.container for token in self.tokens if token.place == "h1"}
        boosted.update(
            index
            for index, container in enumerate(self.containers)
            if container.tag == "article"
        )
        scores = [0] * len(self.containers)
        for token in self.tokens:
            if weight := CORE_WEIGHTS.get(token.kind):
                scores[token.container] += (
                    token.n_words
                    * weight
                    * (MARKED_BONUS if token.container in boosted else 1)
                )
        return scores.index(max(scores))

    def main_part(self) -> "Page":
        """Restrict the page to its ``main`` element, if it has one with words outside links and headlines."""
        for index, container in enumerate(self.containers):
            if container.tag == "main":
                mask = self.core(index)
                if not _count_plain_words(tokens := list(compress(self.tokens, mask))):
                    return self
                offset = mask.index(True)
                return Page(
                    tokens,
                    self.containers,
                    [(start - offset, stop - offset) for start, stop in self.doubtful],
                )
        return self

    def article_around(self, index: int) -> int:
        """Return the index of the nearest ``article`` among a container and its ancestors, or 0 if there is none."""
        while index and self.containers[index].tag != "article":
            index = self.containers[index].parent
        return index

    def within(self, root: int) -> set[int]:
        """Return the indices of ``root`` and its descendants. Index 0 covers only content outside all containers."""
        subtree = {root}
        for index, container in enumerate(self.containers):
            if root and container.parent in subtree:
                subtree.add(index)
        return subtree

    def core(self, root: int) -> list[bool]:
        """Return a mask of the tokens under ``root``. If they have no headline, include one directly before them."""
        subtree = self.within(root)
        mask = [token.container in subtree for token in self.tokens]
        if any(mask) and all(
            token.place != "h1" for token in compress(self.tokens, mask)
        ):
            start = mask.index(True)
            prev_text_index = next(
                (i for i in reversed(range(start)) if self.tokens[i].n_words), start
            )
            if self.tokens[prev_text_index].place == "h1":
                mask[prev_text_index:start] = [True] * (start - prev_text_index)
        return mask


class _BoilerplateSignal(IntEnum):
    """How strongly an element's markup indicates boilerplate."""

    NONE = 0
    HINTED = 1
    NAMED = 2
    CERTAIN = 3


class _ParseProgress(NamedTuple):
    """A snapshot of the parser's counters, including boilerplate. The word count excludes link text."""

    n_tags: int
    n_headlines: int
    n_articles: int
    n_words: int


class _Element(NamedTuple):
    """An open element. Only boilerplate sets ``opened_at``. ``link_surplus`` is the running total at its start tag."""

    tag: str
    place: str = "body"
    container: int = 0
    in_link: bool = False
    is_muted: bool = False
    is_invisible: bool = False
    opened_at: _ParseProgress | None = None
    claim: _BoilerplateSignal = _BoilerplateSignal.NONE
    in_hinted: bool = False
    first_token: int = 0
    link_surplus: int = 0


class _Tokenizer(HTMLParser):
    """An HTML tokenizer. ``wrappers`` holds the ordinals of the start tags whose boilerplate signal is ignored."""

    def __init__(self, html: str, wrappers: Collection[int] = ()):
        super().__init__(convert_charrefs=True)
        self.tokens: list[Token] = []
        self.containers = [Container("", 0)]
        self.doubtful: list[tuple[int, int]] = []
        self._open = [_Element("")]
        self._n_open = Counter()
        self._wrappers = wrappers
        self._n_tags = self._n_headlines = self._n_articles = self._n_words = (
            self._link_surplus
        ) = 0
        self._possible_wrappers: dict[int, int] = {}
        self.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        self.close()
        for unclosed in self._open:
            self._weigh(unclosed, is_closed=False)

    def likely_wrappers(self) -> set[int]:
        """Find boilerplate that may wrap the article, if the rest of the page has no headline and fewer words."""
        if not self._possible_wrappers or any(
            token.place == "h1" for token in self.tokens
        ):
            return set()
        n_words_outside = _count_plain_words(self.tokens)
        return {
            ordinal
            for ordinal, n_words in self._possible_wrappers.items()
            if n_words > n_words_outside
        }

    def handle_starttag(self, tag, attrs):
        while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].place, ()):
            self.handle_endtag(self._open[-1].place)
        parent = self._open[-1]
        is_block = tag in BLOCK_TAGS
        block_tag = tag if is_block else parent.place
        self._n_tags += 1
        signal = self._claim(tag, attrs)
        first_token = len(self.tokens)
        opened_at = None
        if signal >= _BoilerplateSignal.NAMED:
            opened_at = _ParseProgress(
                self._n_tags, self._n_headlines, self._n_articles, self._n_words
            )
        self._n_headlines += tag == "h1"
        self._n_articles += tag == "article"
        # A page's main element is content, even inside a form or a wrapper with a misleading name.
        is_suppressed = tag in INVISIBLE_TAGS or (parent.is_muted and tag != "main")
        is_invisible = tag not in PAGE_LEVEL_TAGS and (
            parent.is_invisible or tag in INVISIBLE_TAGS or _is_hidden(attrs)
        )
        if not is_suppressed:
            is_suppressed = is_invisible or opened_at is not None
            kind = (
                "furniture"
                if is_suppressed
                else "hinted" if signal else _classify_tag(tag, block_tag)
            )
            self.tokens.append(
                Token(
                    kind,
                    block_tag,
                    parent.container,
                    " " if tag == "br" else "",
                    0,
                    is_block,
                )
            )
        if tag in CONTAINER_TAGS:
            self.containers.append(Container(tag, parent.container))
        if tag not in VOID_TAGS:
            container = (
                len(self.containers) - 1 if tag in CONTAINER_TAGS else parent.container
            )
            in_link = parent.in_link or _classify_tag(tag, block_tag) == "link"
            in_hinted = signal == _BoilerplateSignal.HINTED or (
                parent.in_hinted and tag not in ("article", "main")
            )
            signal_fields = signal, in_hinted, first_token, self._link_surplus
            self._open.append(
                _Element(
                    tag,
                    block_tag,
                    container,
                    in_link,
                    is_suppressed,
                    is_invisible,
                    opened_at,
                    *signal_fields,
                )
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag(tag, [])
        while self._n_open[tag]:
            element = self._open.pop()
            self._weigh(element, is_closed=element.tag == tag)
            self._n_open[element.tag] -= 1
            if element.tag == tag:
                if not element.is_muted:
                    kind = _classify_tag(tag, element.place)
                    self.tokens.append(
                        Token(
                            kind,
                            element.place,
                            self._open[-1].container,
                            "",
                            0,
                            tag in BLOCK_TAGS,
                        )
                    )
                return

    def handle_data(self, data):
        parent = self._open[-1]
        n_words = 0 if parent.is_invisible else _count_words(data)
        self._n_words += 0 if parent.in_link else n_words
        if not parent.is_muted:
            kind = (
                "link word"
                if parent.in_link
                else "hinted word" if parent.in_hinted else "word"
            )
            self._link_surplus += n_words if parent.in_link else -n_words
            self.tokens.append(
                Token(kind, parent.place, parent.container, data, n_words)
            )

    def parse_marked_section(self, i, report=True):
        """Parse ``<![...>`` as a comment regardless of its content, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def _claim(self, tag: str, attrs: Attributes) -> _BoilerplateSignal:
        # In a code block, a class such as "comment" is only syntax highlighting.
        if (
            tag in PAGE_LEVEL_TAGS
            or self._n_tags in self._wrappers
            or (tag not in BLOCK_TAGS and self._open[-1].place == "pre")
        ):
            return _BoilerplateSignal.NONE
        return _get_boilerplate_signal(
            tag, attrs, in_article=self._n_open["article"] > 0
        )

    def _weigh(self, element: _Element, is_closed: bool) -> None:
        """Record a finished element if it is a possible article wrapper or suspected boilerplate."""
        if start := element.opened_at:
            has_headline = self._n_headlines > start.n_headlines
            has_article = self._n_articles > start.n_articles
            if element.tag == "form" or not is_closed:
                may_wrap = has_headline or has_article
            else:
                may_wrap = has_headline and (
                    has_article or element.claim == _BoilerplateSignal.NAMED
                )
            if may_wrap:
                self._possible_wrappers[start.n_tags] = self._n_words - start.n_words
        elif element.claim or (
            element.tag in LINK_CONTAINER_TAGS
            and self._link_surplus > element.link_surplus
        ):
            self.doubtful.append((element.first_token, len(self.tokens)))


def tokenize(html: str) -> Page:
    """Tokenize an HTML page, tolerating malformed markup.

    Scripts, styles and comments emit no tokens. A boilerplate element, such as a menu or an advert, collapses
    to a single tag token. If it turns out to wrap the article, as a page-wide form or an unclosed menu does,
    the page is parsed again with that element treated as content. A name that merely contains a boilerplate
    keyword, such as ``social-history``, only changes the token kinds.
    """
    tokenizer = _Tokenizer(html)
    if wrappers := tokenizer.likely_wrappers():
        tokenizer = _Tokenizer(html, wrappers)
    return Page(tokenizer.tokens, tokenizer.containers, tokenizer.doubtful)


def _classify_tag(tag: str, block_tag: str) -> str:
    """Classify a tag as block, link or inline. Headline anchors are inline, as they often link to their own page."""
    return (
        "block"
        if tag in BLOCK_TAGS
        else "link" if tag == "a" and block_tag != "h1" else "inline"
    )


def _count_plain_words(tokens: list[Token]) -> int:
    """Count the words outside links and headlines."""
    return sum(
        token.n_words
        for token in tokens
        if token.kind in CORE_WEIGHTS and token.place != "h1"
    )


def _count_words(text: str) -> int:
    """Count whitespace-separated words, or estimate one per ten characters for languages written without spaces."""
    words = text.split()
    return max(len(words), sum(map(len, words)) // 10)


def _is_hidden(attrs: Attributes) -> bool:
    return any(
        name == "hidden"
        or (
            name == "style" and "display:none" in (value or "").lower().replace(" ", "")
        )
        for name, value in attrs
    )


@lru_cache(maxsize=4_096)
def _split_name(name: str) -> tuple[frozenset[str], frozenset[str]]:
    """Return the words of a name like ``ad-slot``, ``adSlot`` or ``AD_SLOT``, and its last non-generic word.

    The name is split both with and without camelCase boundaries, so ``sideBar`` also yields ``sidebar``.
    """
    splits = [
        list(map(str.lower, re.findall(pattern, name)))
        for pattern in ("[A-Z]?[a-z]+", "[A-Za-z]+")
    ]
    filtered_splits = (
        [word for word in words if len(word) > 1 and word not in PART_WORDS]
        for words in splits
    )
    return frozenset(chain(*splits)), frozenset(
        words[-1] for words in filtered_splits if words
    )


def _get_boilerplate_signal(
    tag: str, attrs: Attributes, in_article: bool
) -> _BoilerplateSignal:
    strong_matches = {tag} & BOILERPLATE_TAGS
    weak_matches = set()
    is_article = tag == "article"
    for name, value in attrs:
        if (name, value) == ("aria-hidden", "true") and tag in BLOCK_TAGS:
            return _BoilerplateSignal.CERTAIN
        if name in ("class", "role") or (name == "id" and tag not in PROSE_TAGS):
            for words, head_words in map(_split_name, (value or "").split()):
                if QUALIFIERS.isdisjoint(words):
                    strong_matches |= BOILERPLATE_WORDS & head_words
                    weak_matches |= BOILERPLATE_WORDS & words
                    in_article |= not ARTICLE_WORDS.isdisjoint(words)
                    is_article |= not ARTICLE_WORDS.isdisjoint(
                        head_words
                    ) and BOILERPLATE_WORDS.isdisjoint(words)
    # An article's own header contains its title, so it is not boilerplate.
    exempt_words = {"header"} if in_article else set()
    if strong_matches := strong_matches - exempt_words:
        return (
            _BoilerplateSignal.CERTAIN
            if tag in BOILERPLATE_TAGS or strong_matches & MASTHEAD_WORDS
            else _BoilerplateSignal.NAMED
        )
    return (
        _BoilerplateSignal.HINTED
        if weak_matches - exempt_words and not is_article
        else _BoilerplateSignal.NONE
    )
