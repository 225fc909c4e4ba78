"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

The standard library's streaming parser splits a page into *lines*, one per text block. Each line gets a
text-to-tag ratio, in which links and elements marked as boilerplate count as markup. The ratios are
smoothed with a Gaussian kernel and split into a low and a high cluster. Lines in the high cluster select
the content regions. Each selected region is kept whole to preserve its headings and short paragraphs.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from keyfold.llm.spread import map_texts

# HTML tags grouped by their role in text extraction: void elements, non-prose content, boilerplate,
# prose, tables, block-level elements and headings.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_PROSE_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_TABLE_TAGS = set("table tbody td tfoot th thead tr".split())
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _PROSE_TAGS
    | _TABLE_TAGS
    | set("address article body center details div main section summary".split())
)
_HEADING_TAGS = {"h1", "h2", "h3"}
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    tag: peers
    for peers in (("td", "th", "tr"), ("td", "th"), ("dd", "dt"), ("li",))
    for tag in peers
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr header login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
# Names with these prefixes, such as "has-sidebar", describe the layout rather than the element itself.
_LAYOUT_PREFIXES = ("has-", "no-", "with-", "without-")
# Keywords that distinguish an article header from a site header.
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD_CHARACTER = re.compile(r"\w")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# The weight of text outside <article> or <main> on pages that use them, and the minimum fraction of
# the best region's text that another region needs to be selected.
_OUTSIDE_WEIGHT = 0.02
_REGION_SHARE = 0.5
# A marked block must exceed this multiple of the page's unmarked text to count as an article wrapper.
_WRAPPER_FACTOR = 2
# Minimum number of consecutive link-only lines that count as a menu.
_MIN_MENU_LINES = 3


def extract_main_text(html: Column | str, sigma: float = 1.0) -> Column:
    """Extract a full page's main text: one block per line in page order, with whitespace trimmed and collapsed.

    Character references are decoded, and `<br>` ends a block. Null, empty and boilerplate-only pages
    return an empty string. Unclosed and unmatched tags are tolerated at any depth. Runs of links and nested
    articles (HTML's convention for reader comments) are removed even without a boilerplate keyword.
    `sigma` is the standard deviation of the smoothing kernel, in lines.
    """

    def extract_batch(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        pages = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(offsets)
        )
        return pa.array(
            [
                "\n".join(
                    line.text
                    for line in _select_content_lines(_parse_lines(page), sigma)
                )
                for page in pages
            ],
            pa.string(),
        )

    return map_texts(html, extract_batch, "string")


def extract_pages(
    pages: DataFrame, html_col: str = "html", text_col: str = "text", sigma: float = 1.0
) -> DataFrame:
    """Add or replace `text_col` with the result of `extract_main_text`, keeping all rows, including duplicates."""
    return pages.withColumn(text_col, extract_main_text(html_col, sigma))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of `values`."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / max(sigma, 1e-9)) ** 2)
    unpadded = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[unpadded]
        / np.convolve(np.ones(len(values)), kernel)[unpadded]
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Return the threshold of the best two-cluster split. A zero is added so the low cluster is always markup."""
    sorted_values = np.sort(np.append(values, 0.0))
    low_counts = np.arange(1, len(sorted_values))
    prefix_sums = np.cumsum(sorted_values)
    low_means = prefix_sums[:-1] / low_counts
    high_means = (prefix_sums[-1] - prefix_sums[:-1]) / low_counts[::-1]
    best_split = np.argmax(
        low_counts * low_counts[::-1] * (high_means - low_means) ** 2
    )
    return (low_means[best_split] + high_means[best_split]) / 2


@dataclass(eq=False, slots=True)
class _Mark:
    """A boilerplate mark on an element. Ambiguous (`doubtful`) marks, like "content-sidebar-wrap", may be `overruled`."""

    kind: str
    doubtful: bool
    outer: "_Mark | None" = None
    overruled: bool = False


@dataclass(eq=False, slots=True)
class _Element:
    """An open block element with its innermost `mark`. `region` is the container its paragraphs belong to."""

    tag: str
    name: str = ""
    parent: "_Element | None" = None
    region: "_Element | None" = None
    mark: _Mark | None = None
    unseen: bool = False
    declared: bool = False


class _Line(NamedTuple):
    text: str
    link_chars: int
    only_links: bool
    tags: int
    element: _Element


class _LineParser(HTMLParser):
    """Converts parser events into lines, using a stack of open elements instead of building a DOM tree."""

    def __init__(self):
        super().__init__()
        root = _Element("")
        root.region = root
        self.lines: list[_Line] = []
        self._open, self._open_tags = [root], Counter()
        self._pieces = []
        self._link_chars = 0
        self._tags = 0
        self._has_own_words = False
        self._in_link = False

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        mark = self._mark_here(tag, attributes)
        hidden = _is_hidden(tag, attributes)
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_line()
        self._tags += 1
        self._in_link |= tag == "a" and "href" in attributes
        if tag in _BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(tag, attributes.get("class") or "", mark, hidden)
        elif tag not in _VOID_TAGS and (
            tag in _IGNORED_TAGS or mark or hidden or self._open_tags[tag]
        ):
            self._push(tag, "", None, unseen=True)

    def handle_endtag(self, tag):
        self._tags += 1
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        if self._open_tags[tag]:
            while self._open[-1].tag != tag:
                self._pop()
            self._pop()

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())
            elif not self._has_own_words:
                self._has_own_words = bool(_WORD_CHARACTER.search(data))

    def parse_marked_section(self, i, report=1):
        """Parse `<![` as a bogus comment, as browsers do. Some `HTMLParser` versions raise on what follows it."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if not self._open[-1].unseen:
            if text := " ".join("".join(self._pieces).split()):
                only_links = self._link_chars > 0 and not self._has_own_words
                self.lines.append(
                    _Line(
                        text,
                        min(self._link_chars, len(text)),
                        only_links,
                        self._tags,
                        self._open[-1],
                    )
                )
            self._pieces, self._link_chars, self._tags, self._has_own_words = (
                [],
                0,
                0,
                False,
            )

    def close(self):
        super().close()
        while len(self._open) > 1:
            self._pop()
        self.end_line()

    def _mark_here(self, tag: str, attributes: dict[str, str | None]) -> _Mark | None:
        """Return an element's mark in context, ignoring highlighted code and ambiguously marked links in paragraphs."""
        if self._open_tags["pre"] and tag not in _BLOCK_TAGS:
            return None
        mark = _detect_boilerplate_mark(tag, attributes)
        if not mark and tag == "article" and self._open_tags["article"]:
            return _Mark("comment", doubtful=True)
        return (
            None
            if mark and mark.doubtful and tag == "a" and self._open[-1].tag == "p"
            else mark
        )

    def _push(
        self, tag: str, class_name: str, mark: _Mark | None, unseen: bool
    ) -> None:
        parent = self._open[-1]
        is_content_tag = tag in ("article", "main")
        outer_mark = parent.mark
        # Some sites wrap the whole page in a form, or in a block that is named after its sidebar.
        if tag == "main":
            outer_mark = None
        elif is_content_tag and outer_mark and outer_mark.kind == "form":
            outer_mark = outer_mark.outer
        if mark:
            mark.outer = (
                _skip_header_marks(outer_mark)
                if mark.kind.endswith("header")
                else outer_mark
            )
        element = _Element(
            tag,
            class_name,
            parent,
            None,
            mark or outer_mark,
            unseen or parent.unseen,
            is_content_tag or parent.declared,
        )
        inherits_region = (
            tag in _PROSE_TAGS or tag in _TABLE_TAGS or parent.region.tag == "article"
        )
        element.region = parent.region if inherits_region else element
        self._open.append(element)
        self._open_tags[tag] += 1

    def _pop(self) -> None:
        self.end_line()
        self._open_tags[self._open.pop().tag] -= 1


def _detect_boilerplate_mark(
    tag: str, attributes: dict[str, str | None]
) -> _Mark | None:
    """Detect boilerplate from the tag, class, id and role. Forms and names that also contain other words are ambiguous."""
    kinds = {tag} & _BOILERPLATE_TAGS
    is_ambiguous = tag not in _BOILERPLATE_TAGS or tag == "form"
    if attributes and tag not in ("html", "body", "main"):
        for key in ("class", "id", "role"):
            for name in (attributes.get(key) or "").split():
                words = {word.lower() for word in _NAME_WORD.findall(name)}
                keywords = words & _BOILERPLATE_KEYWORDS
                is_anchor = key == "id" and tag in _HEADING_TAGS and keywords != words
                if keywords and not is_anchor and not name.startswith(_LAYOUT_PREFIXES):
                    kinds |= (
                        {"article header"}
                        if keywords == {"header"} and words & _ARTICLE_KEYWORDS
                        else keywords
                    )
                    is_ambiguous &= keywords != words
    return _Mark(min(kinds), is_ambiguous) if kinds else None


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    if not attributes or tag in ("html", "body", "main"):
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _parse_lines(page: str) -> list[_Line]:
    parser = _LineParser()
    parser.feed(page)
    parser.close()
    _override_wrapper_marks(parser.lines)
    return parser.lines


def _skip_header_marks(mark: _Mark | None) -> _Mark | None:
    """Return the enclosing mark for a header, or `mark` itself otherwise. Nested headers count as one."""
    return mark.outer if mark and mark.kind.endswith("header") else mark


def _override_wrapper_marks(lines: list[_Line]) -> None:
    """Override ambiguous marks that wrap most of the text if the page has no unmarked title or article."""
    chars_by_mark, candidate_marks = Counter(), []
    for line in lines:
        element = line.element
        chars_by_mark[element.mark] += len(line.text) - line.link_chars
        if element.tag == "h1" or element.region.tag == "article":
            if not element.mark:
                return
            candidate_marks.append(_skip_header_marks(element.mark))
    mark = max(
        filter(None, candidate_marks), key=chars_by_mark.__getitem__, default=None
    )
    wrappers = []
    if chars_by_mark[mark] > _WRAPPER_FACTOR * chars_by_mark[None]:
        while mark and mark.doubtful:
            wrappers.append(mark)
            mark = mark.outer
        for wrapper in wrappers:
            wrapper.overruled = mark is None


def _is_boilerplate(line: _Line) -> bool:
    """Return whether a line is marked as boilerplate. Headings in an article's own header are exempt."""
    element, mark = line.element, line.element.mark
    if (
        mark
        and element.tag in _HEADING_TAGS
        and (element.declared or mark.kind == "article header")
    ):
        mark = _skip_header_marks(mark)
    return bool(mark) and not mark.overruled


def _is_byline(line: _Line) -> bool:
    """Return whether a line is non-heading text in an article header."""
    return _is_boilerplate(line) and line.element.mark.kind == "article header"


def _find_menu_lines(lines: list[_Line]) -> set[int]:
    """Return the indices of link-only lines outside prose and tables, or in a menu-length run. Headings are exempt."""
    menu_indices = set()
    is_link = [
        line.only_links
        and line.element.tag not in _HEADING_TAGS
        and not _is_boilerplate(line)
        for line in lines
    ]
    for is_link_run, indices in groupby(range(len(lines)), is_link.__getitem__):
        if is_link_run:
            run = list(indices)
            menu_indices.update(
                i
                for i in run
                if len(run) >= _MIN_MENU_LINES
                or lines[i].element.tag not in _PROSE_TAGS | _TABLE_TAGS
            )
    return menu_indices


def _select_content_lines(lines: list[_Line], sigma: float) -> list[_Line]:
    """Return the lines of the content regions selected by the high cluster of smoothed text-to-tag ratios."""
    content_chars = np.array(
        [
            0.0 if _is_boilerplate(line) else len(line.text) - line.link_chars
            for line in lines
        ]
    )
    if not content_chars.any():
        return []
    in_content_tag = np.array([line.element.declared for line in lines])
    if content_chars[in_content_tag].any():
        content_chars = content_chars * np.where(in_content_tag, 1, _OUTSIDE_WEIGHT)
    ratios = np.log1p(content_chars / np.maximum([line.tags for line in lines], 1))
    smoothed = gaussian_smooth(ratios, sigma)
    threshold = cluster_threshold(smoothed)
    dense_indices = np.flatnonzero(
        ((smoothed >= threshold) & (ratios >= threshold)) | (ratios == ratios.max())
    ).tolist()

    chars_by_region = Counter()
    for i in dense_indices:
        chars_by_region[lines[i].element.region] += content_chars[i]
    best_region = max(chars_by_region, key=chars_by_region.get)

    def is_selected(region: _Element) -> bool:
        is_sibling = region.parent is best_region.parent and (
            region.tag,
            region.name,
        ) == (best_region.tag, best_region.name)
        return chars_by_region[region] >= _REGION_SHARE * chars_by_region[
            best_region
        ] or (is_sibling and (region.tag != "div" or bool(region.name)))

    def is_content_line(i: int) -> bool:
        element = lines[i].element
        if _is_boilerplate(lines[i]) or not is_selected(element.region):
            return False
        return element.region.tag == "article" or (
            element.tag in _PROSE_TAGS and content_chars[i] > 0
        )

    content_indices = set(
        filter(is_content_line, range(len(lines)))
    ) - _find_menu_lines(lines)
    content_indices.update(
        i for i in dense_indices if is_selected(lines[i].element.region)
    )
    first = min(content_indices)
    last = max(content_indices)
    content_indices.update(
        i for i in range(first, last) if 2 * content_chars[i] > len(lines[i].text)
    )
    title_index = next(
        (i for i in reversed(range(first)) if not _is_byline(lines[i])), first
    )
    if (
        content_chars[title_index]
        and lines[title_index].element.tag == "h1"
        and lines[first].element.tag != "h1"
    ):
        content_indices.add(title_index)
    return [lines[i] for i in sorted(content_indices)]
