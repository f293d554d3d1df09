"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

Each page is streamed through the standard library's HTML parser to produce one line per block. The
lines' text-to-tag ratios are smoothed along the page and split into two clusters. Lines in the
upper cluster select their enclosing regions, so an article keeps its headings and one-word
paragraphs. Link text and text in elements labeled as menus, ads or similar boilerplate count as
markup.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stitchcast.llm.mapping import map_rows, get_arrow_types

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset("blockquote dd dt li p pre".split())
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_LAYOUT_TAGS = frozenset(
    "address body caption details dl fieldset figcaption figure hr ol summary table th tr "
    "ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _CONTAINER_TAGS | _LAYOUT_TAGS
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# ARIA roles and attribute keywords that identify the boilerplate around an article.
_NAMING_ATTRIBUTES = ("class", "id", "aria-label", "itemprop")
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_COMMENT_KEYWORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertisements advertising adverts banner breadcrumb "
    "breadcrumbs consent cookie cookies copyright footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe widget".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry post story".split())

# Comment section headings in English, French, German and Spanish. The bare word is ambiguous: it
# can also be an article subheading, unlike a comment count or a prompt such as "Leave a reply".
_COMMENTS_PATTERN = "(?:comments?|replies|commentaires?|kommentare?|comentarios?)"
_COMMENT_HEADING = re.compile(
    rf"(?P<bare>{_COMMENTS_PATTERN}):?|(?:\d+|readers?'?) {_COMMENTS_PATTERN}(?: (?:on|to) .*)?:?"
    rf"|{_COMMENTS_PATTERN} ?\(\d+\)|(?:add|leave|post) a (?:comment|reply)",
    re.IGNORECASE,
)

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CHARS_PER_FEED = 1 << 20

# Cap the ratio at a full paragraph's length so long lines don't make ordinary ones look sparse.
_MAX_TEXT_TAG_RATIO = 300


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    style_class: str = ""
    block: "_Element | None" = None
    article: "_Element | None" = None
    region: "_Element | None" = None
    is_unseen: bool = False
    is_link: bool = False
    is_furniture: bool = False
    seems_furniture: bool = False
    seems_content: bool = False
    holds_title: bool = False
    reader_heading: str = ""
    n_chars: int = 0
    n_furniture_chars: int = 0
    n_lines: int = 0


@dataclass
class _Line:
    text: str
    block: _Element
    ratio: float
    is_links: bool


class _BlockParser(HTMLParser):
    """HTML parser that collects a page's elements and each line's text fragments and tag count."""

    def __init__(self) -> None:
        super().__init__()
        root = _Element("")
        root.block = root.region = root
        self.elements, self.lines = [root], []
        self._open, self._n_open = [root], Counter()
        self._fragments = []
        self._n_tags = 0
        self._after_break = False
        self._title_parent = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block.tag, ()):
                self._leave(self._open[-1].block.tag)
        elif tag == "a" == self._open[-1].tag:
            self._leave(tag)
        self._n_tags += 1
        if tag == "br" and self._after_break:
            self._end_line()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._n_open[tag]:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._open[-1].n_chars += len(data.strip())
            self._fragments.append((self._open[-1], data))
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _enter(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self._open[-1]
        element = _Element(tag, parent, attrs.get("class", ""))
        element.is_link = parent.is_link or "href" in attrs
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = parent.article or (element if tag == "article" else None)
        element.holds_title = tag in ("h1", "main")
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        element.is_unseen = parent.is_unseen or tag in _INVISIBLE_TAGS or is_hidden

        keywords = self._names(element, attrs)
        element.seems_content = (
            bool(keywords & _CONTENT_KEYWORDS) and not keywords & _COMMENT_KEYWORDS
        )
        exempt_names = {"header"} if parent.article or element.seems_content else set()
        has_boilerplate_role = attrs.get("role") in _BOILERPLATE_ROLES
        element.is_furniture = has_boilerplate_role or (
            tag in _BOILERPLATE_TAGS and tag not in exempt_names
        )
        has_boilerplate_keyword = bool(
            (keywords - exempt_names) & _BOILERPLATE_KEYWORDS
        )
        element.seems_furniture = tag == "form" or (
            has_boilerplate_keyword and tag not in ("html", "body")
        )

        if tag == "h1":
            self._title_parent = parent
        if tag in _HEADING_TAGS and tag <= parent.reader_heading:
            parent.reader_heading = ""
        element.seems_furniture |= bool(parent.reader_heading)

        self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1

    def _names(self, element: _Element, attrs: dict[str, str]) -> set[str]:
        """Extract lowercase keywords from the attributes that describe an element's role.

        Ignore inline elements in code, whose classes are only for syntax highlighting, and the
        ``id`` of an article heading, which repeats the heading text.
        """
        if element.tag not in _BLOCK_TAGS and (
            self._n_open["pre"] or self._n_open["code"]
        ):
            return set()
        if element.article and element.tag in _HEADING_TAGS:
            attrs = {**attrs, "id": ""}
        attr_text = " ".join(filter(None, map(attrs.get, _NAMING_ATTRIBUTES)))
        return {word.lower() for word in _NAME_WORD.findall(attr_text)}

    def _leave(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def _end_line(self) -> None:
        if any(text.strip() for _, text in self._fragments):
            block = self._open[-1].block
            block.n_lines += 1
            self.lines.append((block, self._fragments, self._n_tags))
            self._n_tags = 0
            if block.tag in _HEADING_TAGS and self._announces_readers(block):
                block.is_furniture, block.parent.reader_heading = True, block.tag
        self._fragments = []

    def _announces_readers(self, heading: _Element) -> bool:
        """Return whether this heading starts a comment section.

        The section extends to the next heading of the same or higher rank.
        """
        text = " ".join("".join(text for _, text in self._fragments).split())
        match = heading.tag != "h1" and _COMMENT_HEADING.fullmatch(text)
        is_in_article = heading.article or heading.parent is self._title_parent
        return bool(match) and not (match["bare"] and is_in_article)


def _is_page_wrapper(element: _Element, root: _Element) -> bool:
    """Return whether apparent boilerplate, such as a form or ``has-sidebar``, wraps the main text.

    If it contains the title and a full paragraph, it need not be longer than the footers and
    comments.
    """
    n_element_chars, n_page_chars = (
        node.n_chars - node.n_furniture_chars for node in (element, root)
    )
    if (
        element.holds_title
        and n_element_chars >= _MAX_TEXT_TAG_RATIO
        and 2 * n_element_chars > n_page_chars
    ):
        return True
    is_main_container = 2 * element.n_chars > root.n_chars or element.tag in (
        "article",
        "main",
    )
    return is_main_container and (element.holds_title or element.seems_content)


def _classify_elements(elements: list[_Element]) -> None:
    """Set each element's region and boilerplate flag after parsing, when all text sizes are known.

    A region is the enclosing article, or else the nearest container with more than one bare line.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        may_wrap_content = element.holds_title or element.seems_content
        if element.is_furniture or (element.seems_furniture and not may_wrap_content):
            element.n_furniture_chars = element.n_chars
        element.parent.n_chars += element.n_chars
        element.parent.n_furniture_chars += element.n_furniture_chars
        element.parent.n_lines += element.n_lines + (element.tag in _PROSE_TAGS)
        element.parent.holds_title |= element.holds_title
    for element in descendants:
        element.is_furniture |= element.parent.is_furniture
        element.is_furniture |= element.seems_furniture and not _is_page_wrapper(
            element, root
        )
        is_container = element.tag in _CONTAINER_TAGS and element.n_lines > 1
        element.region = element.article or (
            element if is_container else element.parent.region
        )


def _parse_lines(html: str) -> Iterator[_Line]:
    # Truncate overlong character references: Python rejects integers with thousands of digits.
    html = _OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff"))
    parser = _BlockParser()
    for start in range(0, len(html), _CHARS_PER_FEED):
        parser.feed(html[start : start + _CHARS_PER_FEED])
    parser.close()
    _classify_elements(parser.elements)
    for block, fragments, n_tags in parser.lines:
        content_fragments = [
            (element, text) for element, text in fragments if not element.is_furniture
        ]
        text = " ".join("".join(text for _, text in content_fragments).split())
        n_non_link_chars = sum(
            len(text.strip())
            for element, text in content_fragments
            if not element.is_link
        )
        is_link_heavy = 2 * n_non_link_chars < len(
            text
        ) and block.tag not in _HEADING_TAGS | {"p"}
        yield _Line(
            text,
            block,
            min(n_non_link_chars, len(text)) / max(n_tags, 1),
            is_link_heavy,
        )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian filter truncated at three standard deviations, with zero padding."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values above the Otsu threshold, computed with a zero appended."""
    sorted_values = np.sort(np.append(values, 0))
    n_low = np.arange(1, len(sorted_values))
    n_high = len(sorted_values) - n_low
    low_sums = np.cumsum(sorted_values)[:-1]
    mean_diffs = (sorted_values.sum() - low_sums) / n_high - low_sums / n_low
    return values > sorted_values[np.argmax(n_low * n_high * mean_diffs**2)]


def _region_signature(region: _Element) -> tuple:
    return region.parent, region.tag, region.style_class


def _find_main_article(lines: list[_Line]) -> set[_Element]:
    """Find the article, if any, that contains a paragraph and the page's only title.

    A link-only title indicates a teaser and does not qualify.
    """
    titles = [line for line in lines if line.text and line.block.tag == "h1"]
    if len(titles) != 1 or not titles[0].ratio:
        return set()
    articles_with_prose = {
        line.block.article for line in lines if line.ratio and line.block.tag == "p"
    }
    return (articles_with_prose - {None}) & {titles[0].block.article}


def _select_content_regions(
    lines: list[_Line], dense_mask: np.ndarray, min_share: float
) -> set[_Element]:
    """Select the regions with enough dense text, plus siblings with the same tag and class.

    If any are articles, only those are selected. An article with dense text and a title is exempt
    from ``min_share`` and excludes all regions except articles with the same signature, regardless
    of how much text surrounds it. If the page has no other title, dense text is not required either.
    """
    dense_chars = Counter()
    for line in compress(lines, dense_mask):
        dense_chars[line.block.region] += len(line.text)
    min_chars = min_share * max(dense_chars.values(), default=0)
    regions = {
        region for region, n_chars in dense_chars.items() if n_chars >= min_chars
    }
    titled_articles = {
        region for region in dense_chars if region.article and region.holds_title
    }
    if titled_articles := titled_articles or _find_main_article(lines):
        signatures = set(map(_region_signature, titled_articles))
        return titled_articles | {
            region for region in regions if _region_signature(region) in signatures
        }
    signatures = {
        _region_signature(region)
        for region in regions
        if region.style_class or region.tag == "section"
    }
    siblings = {
        line.block.region
        for line in lines
        if _region_signature(line.block.region) in signatures
    }
    return {region for region in regions if region.article} or regions | siblings


def _is_in_selected_region(
    region: _Element, selection_cache: dict[_Element, bool]
) -> bool:
    """Return whether the region or any ancestor was selected, excluding the page root."""
    path = []
    while region.parent and region not in selection_cache:
        path.append(region)
        region = region.parent.region
    is_selected = bool(region.parent) and selection_cache[region]
    selection_cache.update(dict.fromkeys(path, is_selected))
    return is_selected


def extract_page_text(html: str, sigma: float = 1.0, min_share: float = 0.25) -> str:
    """Extract the main text from a single page. See :func:`extract_main_text`."""
    lines = list(_parse_lines(html))
    if not lines:
        return ""
    ratios = np.array([line.ratio for line in lines])
    # Take the minimum so smoothing cannot inflate the density of a footer that follows a paragraph.
    density = np.minimum(ratios, gaussian_smooth(ratios, sigma)).clip(
        max=_MAX_TEXT_TAG_RATIO
    )
    dense_mask = upper_cluster_mask(np.sqrt(density))
    regions = _select_content_regions(lines, dense_mask, min_share)

    content_lines, next_is_content, selection_cache = (
        [],
        False,
        dict.fromkeys(regions, True),
    )
    for line, is_dense in zip(reversed(lines), dense_mask[::-1], strict=True):
        if line.text and not line.is_links:
            tag, region = line.block.tag, line.block.region
            next_is_content = (
                _is_in_selected_region(region, selection_cache)
                or (region in regions and (is_dense or tag in _PROSE_TAGS))
                or (
                    next_is_content
                    and tag in _HEADING_TAGS
                    and not content_lines[-1].block.article
                )
            )
            content_lines += [line] if next_is_content else []
    return "\n".join(line.text for line in reversed(content_lines))


def extract_main_text(
    pages: DataFrame, *, sigma: float = 1.0, min_share: float = 0.25
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its ``html``, with no shuffle.

    Character references are decoded, whitespace and a single ``<br>`` within a block collapse to
    one space, and blocks are joined with newlines. ``sigma`` is the smoothing width in lines. A
    region counts as content if it has at least ``min_share`` times as much dense text as the page's
    top region.

    Pages are parsed in full regardless of length or nesting depth, and malformed markup is parsed
    on a best-effort basis. Null, empty and textless pages produce an empty string. Each input row
    produces one output row, including rows with null or duplicate IDs. Other columns are ignored.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive.")

    def extract(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (page_id, url, extract_page_text(html, sigma, min_share))
            for page_id, url, html in rows
        )

    sanitized_pages = pages.selectExpr(
        "page_id", "url", "make_valid_utf8(coalesce(html, '')) AS html"
    )
    return map_rows(
        sanitized_pages,
        extract,
        {**get_arrow_types(sanitized_pages, "page_id", "url"), "text": pa.string()},
    )
