"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

Each page is reduced to one line per text block, with blank lines at layout boundaries. Text density
is the sum of text lengths over a sliding window of lines. The article starts where density rises
sharply and ends where it drops to zero. Lines are derived from elements rather than source line
breaks, so minified and pretty-printed pages give the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from creditroll.frames import column
from creditroll.llm.batches import make_batch_udf
from creditroll.llm.expressions import sanitize_utf8
from creditroll.llm.html_lines import (
    ADVERT_WORDS,
    AMBIGUOUS_WEIGHT,
    HEADING_TAGS,
    SENTENCE_END,
    WINDOW_LINES,
    Box,
    Line,
    strip_markup,
)

# Fraction of the main region's peak density that another region must reach to count as dense.
RISE_THRESHOLD_RATIO = 0.25

# Minimum peak density for a main region inside boilerplate. Below this, the page has no article.
MIN_BOILERPLATE_PEAK = 160

# Score multiplier, applied once if a region contains an h1 and once if it is inside an article.
HINT_WEIGHT = 4


def main_text(html: Column) -> Column:
    """Extract a page's article text, or an empty string if the page is null, empty or has no article.

    Character references are decoded, whitespace is collapsed, and blocks are joined with single
    spaces in document order. Tolerates malformed markup and runs in time linear in the page length.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(extract_main_text, pages.to_pylist()), pa.string())

    return make_batch_udf(lambda: extract_batch, "string")(sanitize_utf8(html))


def with_main_text(
    pages: DataFrame, html: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add a column with each row's `main_text`, preserving duplicate rows. Requires no shuffle.

    Overwrites `output_col` if it exists. Empty input produces an empty DataFrame. A task needs
    memory of up to about 30 times the size of its largest page.
    """
    return pages.withColumn(output_col, main_text(column(html)))


class TextRegion(NamedTuple):
    """A range of lines from a rise in text density to its next drop to zero."""

    start: int
    stop: int
    peak: int


def find_text_regions(lengths: Sequence[int]) -> Iterator[TextRegion]:
    """Yield the regions where the trailing window sum of line lengths is nonzero."""
    prefix_sums = list(accumulate([*[0] * WINDOW_LINES, *lengths, *[0] * WINDOW_LINES]))
    start = peak = 0
    for i in range(len(lengths) + WINDOW_LINES):
        window_sum = prefix_sums[i + WINDOW_LINES] - prefix_sums[i]
        if window_sum:
            start = start if peak else i
            peak = max(peak, window_sum)
        elif peak:
            yield TextRegion(start, i - WINDOW_LINES + 1, peak)
            peak = 0


def extract_main_text(html: str) -> str:
    """Extract the text from the article's first region through its last.

    The highest-scoring region (the first, on ties) is the main region, regardless of its container.
    Images and ads can split an article, so regions that continue the main one are also included.
    Text between these regions is kept, however short, if it is inside the article's box.
    """
    lines = strip_markup(html)
    regions = list(find_text_regions([line.length for line in lines]))
    if not regions:
        return ""
    article = _Article(
        lines, max(regions, key=lambda region: _score_region(lines, region))
    )
    if (
        article.home.weight < AMBIGUOUS_WEIGHT
        and article.main.peak < MIN_BOILERPLATE_PEAK
    ):
        return ""
    selected = [
        region
        for previous, region in pairwise([None, *regions])
        if article.has(region, previous)
    ]
    selected_indices = {
        i for region in selected for i in range(region.start, region.stop)
    }
    article_lines = [
        line
        for i, line in enumerate(
            lines[selected[0].start : selected[-1].stop], selected[0].start
        )
        if article.allows(line) and (i in selected_indices or article.surrounds(line))
    ]
    if article_lines[0].tag not in HEADING_TAGS and (
        first_index := regions.index(selected[0])
    ):
        previous_lines = _region_lines(lines, regions[first_index - 1])
        article_lines[:0] = [
            line for line in previous_lines if line.tag == "h1" and article.allows(line)
        ]
    return " ".join(line.text for line in article_lines)


class _Article:
    """Article bounds from the main region: `home` is its longest line's box, and `box` encloses it all."""

    def __init__(self, lines: Sequence[Line], main_region: TextRegion):
        main_lines = _region_lines(lines, main_region)
        self.lines = lines
        self.main = main_region
        self.is_one_block = len(main_lines) == 1
        self.home = max(main_lines, key=lambda line: line.length * line.box.weight).box
        self.box: Box = self.home.article or self.home
        while not (
            self.box.holds(main_lines[0].box) and self.box.holds(main_lines[-1].box)
        ):
            self.box = self.box.parent

    def allows(self, line: Line) -> bool:
        """Return whether a line has text and any boilerplate around it also wraps the main region."""
        return bool(line.text) and (
            not line.box.furniture or line.box.furniture.holds(self.home)
        )

    def surrounds(self, line: Line) -> bool:
        return bool(self.box.parent) and self.box.holds(line.box)

    def has(self, region: TextRegion, previous: TextRegion | None) -> bool:
        """Return whether a region is the main region or a continuation of it."""
        allowed_lines = list(filter(self.allows, _region_lines(self.lines, region)))
        if region == self.main or not allowed_lines:
            return bool(allowed_lines)
        box = max(allowed_lines, key=lambda line: line.length).box
        same_layout = (
            box.layout == self.home.layout and box.article is self.home.article
        )
        if self.surrounds(allowed_lines[0]) or box is self.box:
            return same_layout or box is self.box or box.article is self.box

        # Outside the article box, the layout must match `home`. Without a class, that is a weak signal.
        is_dense = region.peak >= RISE_THRESHOLD_RATIO * self.main.peak
        previous_boilerplate = previous and self.lines[previous.start].box.furniture
        if box.has_class or (
            previous_boilerplate and previous_boilerplate.marks & ADVERT_WORDS
        ):
            return same_layout and (
                is_dense or bool(SENTENCE_END.search(allowed_lines[-1].text[-2:]))
            )
        return same_layout and is_dense and self.is_one_block


def _region_lines(lines: Sequence[Line], region: TextRegion) -> list[Line]:
    return [line for line in lines[region.start : region.stop] if line.text]


def _score_region(lines: Sequence[Line], region: TextRegion) -> float:
    text_lines = _region_lines(lines, region)
    num_hints = any(line.tag == "h1" for line in text_lines) + bool(
        text_lines[0].box.article
    )
    return (
        sum(line.length * line.box.weight for line in text_lines)
        * HINT_WEIGHT**num_hints
    )
