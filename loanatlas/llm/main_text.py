"""Main text extraction from web pages, using the maximum-scoring subsequence of words and tags.

Based on Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation" (2009). Words and tags are grouped into a few hundred classes, and labelled pages are
used to estimate the probability p that each class belongs to the main content. A word scores p,
which is positive, and a tag scores log p, which is negative. The main content is the contiguous
region with the highest total score, excluding embedded boilerplate such as adverts. Pages are
processed independently, without a shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.llm.markup import (
    INLINE_TAGS,
    PROSE_TAGS,
    UNCLAIMED,
    PageSegment,
    parse_page,
)
from loanatlas.llm.rows import sample_by_hash, map_rows, slice_batches
from loanatlas.llm.words import IRREGULAR_WHITESPACE_PATTERN

# Prior probability of being main content, by zone, for plain words, linked words, inline tags,
# prose tags and other tags. Pages that mark up their main content use the zones "marked", "inset"
# (boilerplate inside the marked content) and "outside".
PRIORS = {
    "marked": (0.95, 0.5, 0.99, 0.98, 0.9),
    "inset": (0.001, 0.001, 0.999, 0.999, 0.999),
    "outside": (0.02, 0.005, 0.7, 0.5, 0.02),
    "unmarked": (0.6, 0.1, 0.9, 0.85, 0.02),
    "furniture": (0.0001, 0.0001, 0.9, 0.8, 0.1),
}
# Weight of the prior, as a pseudo-count of observations.
PRIOR_STRENGTH = 20

_WORD, _LINKED_WORD, _LAYOUT = "#word", "#link", "div"
_WHITESPACE_PATTERN = re.compile(IRREGULAR_WHITESPACE_PATTERN)


class Feature(NamedTuple):
    """A class of words or tags, identified by page zone and token type."""

    zone: str
    name: str


@dataclass(frozen=True)
class FeatureWeights:
    """Per-feature occurrence counts from labelled pages: in the main content, and in total."""

    seen: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def score(self, feature: Feature) -> float:
        """Return the score that one word or tag of this class contributes to a region."""
        zone, name = feature
        kind_flags = (
            name == _WORD,
            name == _LINKED_WORD,
            name in INLINE_TAGS,
            name in PROSE_TAGS,
            name == _LAYOUT,
        )
        prior = PRIORS[zone][kind_flags.index(True)]
        inside, total = self.seen.get(feature, (0, 0))
        probability = (inside + PRIOR_STRENGTH * prior) / (total + PRIOR_STRENGTH)
        return probability if name in (_WORD, _LINKED_WORD) else math.log(probability)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return pages with exactly one ``<article>`` element, labelled with its content span."""
    open_tag = F.lit(r"(?i)<article(?:\s[^<>]*+)?>")
    start = F.length(F.split("html", open_tag, 2)[0]) + F.length(
        F.regexp_substr("html", open_tag)
    )
    end = F.length(F.split("html", "(?i)</article", 2)[0])
    article_pages = pages.select(_html_column()).filter(
        F.regexp_count("html", open_tag) == 1
    )
    return article_pages.select("html", start.alias("start"), end.alias("end")).filter(
        "start < end"
    )


def learn_weights(labelled_pages: DataFrame) -> FeatureWeights:
    """Learn feature weights from pages whose main content spans ``[start, end)`` in ``html``.

    Each page is counted as is, and again with its content markup ignored, so that the weights also
    apply to pages without such markup. Rows containing nulls are skipped.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, total = Counter(), Counter()
        for page in (
            row for batch in slice_batches(batches, "html") for row in batch.to_pylist()
        ):
            segments = parse_page(page["html"])
            for content_level in {_max_content_level(segments), UNCLAIMED}:
                for segment, (feature, count) in zip(
                    segments, _features(segments, content_level)
                ):
                    total[feature] += count
                    inside[feature] += count * (
                        page["start"] <= segment.offset < page["end"]
                    )
        if total:
            counts = [
                key._asdict() | {"inside": inside[key], "total": total[key]}
                for key in total
            ]
            yield pa.RecordBatch.from_pylist(counts)

    pages = labelled_pages.select(_html_column(), "start", "end").dropna()
    counts = pages.mapInArrow(
        count_features, "zone string, name string, inside long, total long"
    )
    sums = counts.groupBy("zone", "name").sum("inside", "total").collect()
    return FeatureWeights(
        {(zone, name): (inside, total) for zone, name, inside, total in sums}
    )


def extract_main_text(
    pages: DataFrame, weights: FeatureWeights | None = None, sample_pages: int = 2000
) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by two line feeds. If ``weights`` is omitted, it is learned from a sample of
    about ``sample_pages`` pages, using those that :func:`label_by_markup` can label.

    Null, empty and boilerplate-only pages produce empty text. Ties go to the first region. Rows
    are processed independently, so other columns and duplicate rows have no effect.
    """
    if weights is None:
        sample = sample_by_hash(
            pages.select(F.col("page_id"), _html_column()), sample_pages
        )
        weights = learn_weights(label_by_markup(sample))

    def extract_batch(html_batch: pa.Array) -> list:
        texts = [
            extract_page_text(html or "", weights) for html in html_batch.to_pylist()
        ]
        return [pa.array(texts, pa.string())]

    return map_rows(pages, [_html_column()], extract_batch, "text string", ["html"])


def extract_page_text(html: str, weights: FeatureWeights) -> str:
    """Extract the main text from a single page."""
    segments = parse_page(html)
    features = list(_features(segments, _max_content_level(segments)))
    scores = {feature: weights.score(feature) for feature in dict(features)}
    start, end = find_max_score_range(
        scores[feature] * count for feature, count in features
    )
    blocks = [[]]
    for _, tag, text, context in segments[start:end]:
        if tag and tag not in INLINE_TAGS:
            blocks.append([])
        elif not context.furniture:
            blocks[-1].append(" " if tag == "br" else text)
    return "\n\n".join(
        filter(
            None,
            (_WHITESPACE_PATTERN.sub(" ", "".join(block)).strip() for block in blocks),
        )
    )


def find_max_score_range(scores: Iterable[float]) -> tuple[int, int]:
    """Return the maximum-sum half-open range (Kadane's algorithm); empty if no score is positive."""
    best_range = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_range = (start, index + 1)
            best_sum = running_sum
    return best_range


def _html_column() -> Column:
    return F.make_valid_utf8(F.col("html").cast("string")).alias("html")


def _max_content_level(segments: Sequence[PageSegment]) -> int:
    text_segments = (
        segment
        for segment in segments
        if not segment.setting.furniture and segment.text.strip()
    )
    return max((segment.setting.claim for segment in text_segments), default=UNCLAIMED)


def _features(
    segments: Sequence[PageSegment], content_level: int
) -> Iterator[tuple[Feature, int]]:
    """Yield each segment's feature and token count. ``content_level`` and above count as marked."""
    for _, tag, text, (level, is_boilerplate, is_link, _) in segments:
        if content_level != UNCLAIMED and level >= content_level:
            zone = "inset" if is_boilerplate else "marked"
        else:
            zone = (
                "furniture"
                if is_boilerplate
                else "unmarked" if content_level == UNCLAIMED else "outside"
            )
        if tag is None:
            yield Feature(zone, _LINKED_WORD if is_link else _WORD), len(text.split())
        else:
            yield Feature(
                zone, tag if tag in INLINE_TAGS or tag in PROSE_TAGS else _LAYOUT
            ), 1
