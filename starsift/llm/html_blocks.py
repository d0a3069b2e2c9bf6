"""Parse a web page into a flat list of text blocks and compute features for classifying them.

The shallow features follow Kohlschütter, Fankhauser and Nejdl (WSDM 2010): word count and link
density of a block and its neighbours. These cannot distinguish a user comment from an article
paragraph, so the classifier also receives features derived from the surrounding markup.
"""

import itertools
import re
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "in_furniture",
    "in_article",
    "beside_article",
    "is_prose_element",
    "is_heading",
    "is_title",
    "container_share",
)

# HTML element categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre".split()
)
_CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
_SECTION_TAGS = set("article div header section".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _CONTAINER_TAGS
    | set(
        "address details dialog dl fieldset figure hr menu ol summary table th tr ul".split()
    )
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option p td th tr".split())

# Tags and attribute keywords that sites use to identify article content and boilerplate.
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_ARTICLE_TAGS = set("article main".split())
_ARTICLE_KEYWORDS = set("article articlebody content entry main post story".split())
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner"
    " breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie"
    " cookies copyright dialog disclaimer discussion disqus foot footer gdpr legal login masthead"
    " menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended"
    " related replies reply respond search share sharing side sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar widget".split()
)
# Modifier classes like `has-sidebar` or `comments-open` do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|\S*-(?:open|closed)\b)"
)
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# No code point needs this many digits, and Python refuses to parse very long integers.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
# Container id shared by all blocks in an article, regardless of nesting.
_ARTICLE = -1
_TITLE_TAGS = ("h1", "h2")
# A title is followed within a few blocks by its lead, a paragraph longer than a byline or tagline.
_MAX_BLOCKS_TO_LEAD = 4
_MIN_PARAGRAPH_WORDS = 17
_MAX_BYLINE_WORDS = 10
_MAX_COMMENT_PARAGRAPHS = 2
# With fewer words, a title and its text may be a banner or a summary rather than the article.
_MIN_ARTICLE_WORDS = 50


class ElementContext(NamedTuple):
    """Context for the text in an open element, derived from the element and its ancestors."""

    tag: str = ""
    block_tag: str = ""
    unseen: bool = False
    linked: bool = False
    furniture: bool = False
    article: bool = False
    # Ids of the innermost container and of the container enclosing the innermost block element.
    inner: int = 0
    container: int = 0
    # Number of open containers, excluding sections because they subdivide a single text.
    depth: int = 0
    # Index of the innermost boilerplate element among all boilerplate elements.
    mark: int = 0
    # Container id of the outermost `<article>` element.
    story: int = 0


class TextBlock(NamedTuple):
    """A run of text between two block boundaries."""

    text: str
    words: int
    link_density: float
    setting: ElementContext
    # Depth of the innermost container shared with the previous block.
    shared_depth: int = 0

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)

    @property
    def is_paragraph(self) -> bool:
        return self.plain_words >= _MIN_PARAGRAPH_WORDS and not self.setting.furniture

    @property
    def is_link(self) -> bool:
        return self.link_density > 0.5


class _TextBlockParser(HTMLParser):
    def __init__(self, wrappers: Container[int]):
        super().__init__(convert_charrefs=True)
        self.blocks: list[TextBlock] = []
        # The enclosing `mark` of each boilerplate element, or None if it cannot be a layout wrapper.
        self.outer_marks: list[int | None] = [None]
        self._wrappers = wrappers
        self._shared_depth = 0
        self._open = [ElementContext()]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, ElementContext]] = []
        self._numbers = itertools.count(1)
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            # A single line break is whitespace; two in a row end the block.
            if self._after_break:
                self.end_block()
            self.handle_data(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._setting(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        ends_block = tag in _BLOCK_TAGS and not self._open[-1].unseen
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
        if ends_block:
            self.end_block()
            self._shared_depth = min(self._shared_depth, self._open[-1].depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class raises an error."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        contexts = [context for data, context in fragments if data.strip()]
        if not contexts:
            return
        context = next(
            (context for context in contexts if not context.furniture), contexts[0]
        )
        # Drop boilerplate embedded in other text, such as an inline ad.
        fragments = [
            fragment
            for fragment in fragments
            if fragment[1].furniture <= context.furniture
        ]
        words = "".join(data for data, _ in fragments).split()
        link_words = "".join(
            data for data, element in fragments if element.linked
        ).split()
        density = sum(map(len, link_words)) / sum(map(len, words))
        self.blocks.append(
            TextBlock(" ".join(words), len(words), density, context, self._shared_depth)
        )
        self._shared_depth = context.depth

    def _naming_words(self, tag: str, attributes: dict[str, str | None]) -> set[str]:
        """Return attribute tokens describing an element's role, ignoring syntax highlighting."""
        if tag in ("html", "body") or self._open_tags["pre"] or self._open_tags["code"]:
            return set()
        values = {key: attributes.get(key) or "" for key in _NAMING_ATTRIBUTES}
        in_heading = tag in _HEADING_TAGS or self._open[-1].block_tag in _HEADING_TAGS
        # A heading id, such as `social-media`, is usually a slug of the heading text.
        if (
            in_heading
            and not _tokenize_attribute_values(values["id"]) <= _BOILERPLATE_KEYWORDS
        ):
            del values["id"]
        return _tokenize_attribute_values(" ".join(values.values()))

    def _setting(self, tag: str, attributes: dict[str, str | None]) -> ElementContext:
        parent = self._open[-1]
        tokens = self._naming_words(tag, attributes) if attributes else set()
        # A header inside an article holds its title; any other header is a site header.
        is_site_header = (tag == "header" or "header" in tokens) and not parent.article
        is_flagged = (
            is_site_header
            or tag in _BOILERPLATE_TAGS
            or not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
        )
        boilerplate_id = parent.mark
        if is_flagged:
            boilerplate_id = len(self.outer_marks)
            can_be_wrapper = not is_site_header and (
                tag == "form" or tag not in _BOILERPLATE_TAGS
            )
            self.outer_marks.append(parent.mark if can_be_wrapper else None)
            is_flagged = boilerplate_id not in self._wrappers
        # Ancestors of `<main>`, or of an `<article>` in a page-level form, are layout wrappers.
        is_main = (
            tag == "main"
            or tag == "article"
            and self._open_tags["form"] > 0
            and not is_flagged
        )
        is_boilerplate = (parent.furniture or is_flagged) and not is_main
        in_article = (
            parent.article
            or tag in _ARTICLE_TAGS
            or not tokens.isdisjoint(_ARTICLE_KEYWORDS)
        )
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        inner_id = next(self._numbers) if tag in _CONTAINER_TAGS else parent.inner
        return ElementContext(
            tag=tag,
            block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
            unseen=parent.unseen
            or tag in _NON_TEXT_TAGS
            or bool(hidden)
            and tag not in ("html", "body"),
            linked=parent.linked or tag == "a" and "href" in attributes,
            furniture=is_boilerplate,
            article=in_article and not is_boilerplate,
            inner=inner_id,
            container=(
                _ARTICLE
                if in_article
                else parent.inner if tag in _BLOCK_TAGS else parent.container
            ),
            depth=parent.depth + (tag in _CONTAINER_TAGS and tag != "section"),
            mark=boilerplate_id if is_boilerplate else 0,
            story=parent.story or (inner_id if tag == "article" else 0),
        )


def _tokenize_attribute_values(values: str) -> set[str]:
    return set(
        map(
            str.lower,
            _ATTRIBUTE_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", values)),
        )
    )


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Extract visible text as blocks with normalized whitespace. Tolerates malformed HTML."""
    page = _parse_html(html)
    wrappers = _wrappers(page.blocks, page.outer_marks)
    return _parse_html(html, wrappers).blocks if wrappers else page.blocks


def _parse_html(html: str, wrappers: Container[int] = ()) -> _TextBlockParser:
    parser = _TextBlockParser(wrappers)
    parser.feed(
        _OVERLONG_CHAR_REF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.lstrip("\ufeff")
        )
    )
    # If the page is truncated inside a tag or comment, do not flush the remainder as text.
    if not re.match(r"<[a-zA-Z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser


def _wrappers(blocks: list[TextBlock], parent_ids: list[int | None]) -> set[int]:
    """Return the `mark` ids of page wrappers with boilerplate-like names, such as `sidebar-right`.

    A wrapper contains a title and at least as many words as the non-boilerplate text, which must
    not have a title of its own.
    """
    titled_ids = [
        block.setting.mark for block in blocks if block.setting.block_tag == "h1"
    ]
    if not titled_ids or 0 in titled_ids:
        return set()
    word_counts = Counter()
    for block in blocks:
        word_counts[block.setting.mark] += block.plain_words
    element_id = max(titled_ids, key=word_counts.get)
    wrapper_ids = set()
    if word_counts[element_id] < max(word_counts[0], _MIN_ARTICLE_WORDS):
        return set()
    while element_id:
        wrapper_ids.add(element_id)
        element_id = parent_ids[element_id]
    return set() if element_id is None else wrapper_ids


def _find_comment_blocks(blocks: list[TextBlock]) -> set[int]:
    """Return the block indices of likely user comments, including any preceding heading.

    A comment is a short, untitled container that starts with a plain byline.
    """
    comment_indices, start = set(), 0
    while start + 1 < len(blocks):
        first, depth, stop = blocks[start], blocks[start + 1].shared_depth, start + 1
        is_byline = (
            first.words <= _MAX_BYLINE_WORDS
            and first.setting.block_tag in _SECTION_TAGS
        )
        if is_byline and first.shared_depth < depth and not first.setting.furniture:
            while stop < len(blocks) and blocks[stop].shared_depth >= depth:
                if blocks[stop].setting.block_tag in _TITLE_TAGS:
                    break
                stop += 1
            else:
                previous_tag = blocks[start - 1].setting.block_tag if start else ""
                n_paragraphs = sum(block.is_paragraph for block in blocks[start:stop])
                if previous_tag != "h1" and n_paragraphs <= _MAX_COMMENT_PARAGRAPHS:
                    comment_indices.update(
                        range(start - (previous_tag in _HEADING_TAGS), stop)
                    )
        start = stop
    return comment_indices


def _find_title_container(blocks: list[TextBlock], comment_indices: set[int]) -> range:
    """Return the block range of the smallest container with the page title and lead paragraph."""
    candidates = []
    content_indices = [
        i
        for i, block in enumerate(blocks)
        if not (block.setting.furniture or i in comment_indices)
    ]
    for position, title in enumerate(content_indices):
        if (title_tag := blocks[title].setting.block_tag) in _TITLE_TAGS:
            for lead in content_indices[
                position + 1 : position + 1 + _MAX_BLOCKS_TO_LEAD
            ]:
                if blocks[lead].is_link or blocks[lead].setting.block_tag == "h1":
                    break
                if blocks[lead].is_paragraph:
                    candidates.append((title_tag, title, lead))
                    break
    if not candidates:
        return range(0)
    _, start, last = min(candidates)
    depth = min(block.shared_depth for block in blocks[start + 1 : last + 1])
    while start > 0 and blocks[start].shared_depth >= depth:
        start -= 1
    while last + 1 < len(blocks) and blocks[last + 1].shared_depth >= depth:
        last += 1
    n_words = sum(block.plain_words for block in blocks[start : last + 1])
    return range(start, last + 1) if n_words >= _MIN_ARTICLE_WORDS else range(0)


def _find_titled_articles(blocks: list[TextBlock]) -> set[int]:
    """Return ids of titled `<article>` elements if they hold all article titles and enough text."""
    article_blocks = [block for block in blocks if block.setting.article]
    titled_ids = {
        block.setting.story
        for block in article_blocks
        if block.setting.block_tag == "h1"
    }
    n_words = sum(
        block.plain_words
        for block in article_blocks
        if block.setting.story in titled_ids
    )
    return (
        titled_ids if 0 not in titled_ids and n_words >= _MIN_ARTICLE_WORDS else set()
    )


def _infer_block_flags(
    blocks: list[TextBlock], title_container: range, comment_indices: set[int]
) -> list[TextBlock]:
    """Infer boilerplate and article flags that are not explicit in the markup.

    Comments after the last paragraph of the title container are boilerplate. If the page has no
    article, that container is treated as one unless it spans the whole page or contains menus. If
    there is a titled `<article>`, teasers and other content in a wrapper such as `<main>` are
    excluded from the article.
    """
    article_ids = _find_titled_articles(blocks)
    content_indices = [
        i
        for i in title_container
        if not (i in comment_indices or blocks[i].setting.furniture)
    ]
    last_paragraph = max(
        (i for i in content_indices if blocks[i].is_paragraph), default=len(blocks)
    )
    is_article = not (
        len(title_container) == len(blocks)
        or any(block.setting.article for block in blocks)
        or any(blocks[i].is_link for i in content_indices)
    )

    def infer_context(index: int, context: ElementContext) -> ElementContext:
        if index in comment_indices and index > last_paragraph:
            return context._replace(furniture=True, article=False)
        if is_article and index in title_container and not context.furniture:
            return context._replace(article=True, container=_ARTICLE)
        if article_ids and context.article and context.story not in article_ids:
            return context._replace(article=False)
        return context

    return [
        block._replace(setting=infer_context(i, block.setting))
        for i, block in enumerate(blocks)
    ]


def compute_block_features(blocks: list[TextBlock]) -> np.ndarray:
    """Compute one row of `FEATURES` for each block of a page.

    If the page has no article, blocks outside the title container are `beside_article`. These
    blocks and boilerplate have a `container_share` of 0. For the remaining blocks, it is the
    fraction of their combined non-link words that are in the same container.
    """
    comment_indices = _find_comment_blocks(blocks)
    title_container = _find_title_container(blocks, comment_indices)
    blocks = _infer_block_flags(blocks, title_container, comment_indices)
    article_indices = {
        i for i, block in enumerate(blocks) if block.setting.article
    } or title_container
    beside_article = [
        bool(article_indices) and i not in article_indices for i in range(len(blocks))
    ]

    word_counts = Counter()
    for block, is_outside in zip(blocks, beside_article):
        if not (is_outside or block.setting.furniture):
            word_counts[block.setting.container] += block.plain_words
    total = word_counts.total() or 1

    padding = TextBlock("", 0, 0.0, ElementContext())
    neighbours = zip([padding, *blocks], blocks, [*blocks[1:], padding], beside_article)
    rows = [
        (
            *(block.words, block.link_density),
            *(previous_block.words, previous_block.link_density),
            *(next_block.words, next_block.link_density),
            block.setting.furniture,
            block.setting.article,
            is_outside,
            block.setting.block_tag in _PROSE_TAGS,
            block.setting.block_tag in _HEADING_TAGS,
            block.setting.block_tag == "h1"
            and not (is_outside or block.setting.furniture),
            (
                0
                if is_outside or block.setting.furniture
                else word_counts[block.setting.container] / total
            ),
        )
        for previous_block, block, next_block, is_outside in neighbours
    ]
    return np.array(rows, float).reshape(-1, len(FEATURES))
