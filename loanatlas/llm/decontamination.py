"""Benchmark contamination detection using latent semantic retrieval and word-level verification.

The benchmark is the query set and is processed in groups of bounded size, with one latent space
fitted per group. Each corpus scan covers several groups and compares every document passage with
every passage in those groups. Search hits are only candidates, and are verified against the
surrounding words.

IDF weights are computed over all documents. Each space is fitted on its group plus every corpus
passage, which takes two passes per group. The group is weighted more heavily so that the rare
words that distinguish an item keep their own direction in the space.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.llm import latent
from loanatlas.llm.arrays import to_list_array, lengths_to_offsets
from loanatlas.llm.latent import (
    BLOCK_WORDS,
    LatentSearch,
    Vocabulary,
    split_into_blocks,
    hash_normalized_words,
)
from loanatlas.llm.rows import document_key, slice_batches, text, join_document_results
from loanatlas.llm.steps import distilled
from loanatlas.scratch import materialize, materialize_with_metrics

# Weight of the corpus relative to the benchmark passages when fitting a latent space.
CORPUS_WEIGHT = 0.25
# Each fitting task shuffles a full matrix, so small partitions are coalesced to this many passages.
PASSAGES_PER_TASK = 250_000
# Number of trailing words used as an item's answer when there is no answer column.
TRAILING_WORDS = 4
# Maximum length of a paraphrase relative to its item.
MAX_SPAN_RATIO = 1.5

_MATCH_SCHEMA = "doc long, version long, item_id long, kind string, overlap double"


@dataclass(frozen=True)
class MatchCriteria:
    """Candidate retrieval settings and match thresholds."""

    # Minimum fraction of the item's words in the longest common subsequence (LCS) for a copy.
    copy_overlap: float = 0.7
    # Minimum LCS fraction of the question for a paraphrase. The answer must also appear verbatim.
    paraphrase_overlap: float = 0.4
    # Minimum number of consecutive item words for an excerpt.
    excerpt_words: int = 13
    # Minimum number of matching words for any match. Shorter items are never detected.
    least_words: int = 8
    # Latent space dimensions and hit thresholds; see :class:`latent.LatentSearch`. If cosine is
    # None, the threshold is estimated from the similarity expected by chance.
    rank: int = 128
    cosine: float | None = None
    share: float = 0.2
    # Vocabulary per latent space: the terms from about group_words benchmark words, plus the
    # corpus_terms most frequent terms in the corpus.
    group_words: int = 16_384
    corpus_terms: int = 4096
    # Number of latent spaces a task holds at once. Larger benchmarks need more corpus scans.
    groups_per_scan: int = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``, the benchmark items found in each document.

    ``benchmark`` has ``item_id`` and ``text`` columns, and ``answer`` optionally names its answer
    column. Each match contains the ``item_id``, the ``kind`` (copy, paraphrase or excerpt; see
    :class:`MatchCriteria`) and the ``overlap``. Case and punctuation are ignored.

    Null and empty texts on either side never match, and an empty benchmark flags no documents.
    IDs in either table may be null or duplicated; identical items are reported once.
    """
    texts = docs.select(*document_key(), F.make_valid_utf8(text()).alias("text"))

    def find_matches() -> DataFrame:
        idf, num_blocks = latent.compute_idf(texts)
        matchers = (
            _Matcher(
                items, _build_search(items, idf, texts, num_blocks, criteria), criteria
            )
            for items in _iter_item_groups(benchmark, answer, criteria)
        )
        match_dfs = [
            materialize(_scan(texts, matcher_batch))
            for matcher_batch in batched(matchers, criteria.groups_per_scan)
        ]
        empty_df = docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)
        sorted_matches = F.sort_array(
            F.collect_set(F.struct("item_id", "kind", "overlap"))
        )
        by_document = reduce(DataFrame.union, match_dfs, empty_df).groupBy(
            "doc", "version"
        )
        return by_document.agg(sorted_matches.alias("all"))

    def build_result(doc_result: Column) -> Column:
        matches = F.coalesce(doc_result["all"], F.array())
        return F.struct(
            doc_result.isNotNull().alias("contaminated"), matches.alias("matches")
        )

    return join_document_results(
        docs, distilled(docs.sparkSession, find_matches), build_result
    )


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using bit-parallel dynamic programming."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for word_mask in filter(None, map(position_masks.get, right)):
        matched = row & word_mask
        row = (row + matched | row - matched) & full_mask
    return len(left) - row.bit_count()


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: list[int]
    question: list[int]
    answer: list[int]

    def pieces(self) -> list[tuple[int, int]]:
        """Split the item evenly into the fewest word ranges that each fit in a block."""
        num_chunks = -(-len(self.words) // BLOCK_WORDS)
        return list(
            pairwise(len(self.words) * i // num_chunks for i in range(num_chunks + 1))
        )

    def reach(self, passage_start: int, chunk_start: int, chunk_end: int) -> slice:
        """Return the word range that may contain the item and answer, given a hit on one chunk."""
        before = int(MAX_SPAN_RATIO * chunk_start) + BLOCK_WORDS
        after = (
            int(MAX_SPAN_RATIO * (len(self.words) - chunk_end + len(self.answer)))
            + BLOCK_WORDS
        )
        return slice(
            max(passage_start - before, 0), passage_start + 2 * BLOCK_WORDS + after
        )

    def match(
        self, region: list[int], criteria: MatchCriteria
    ) -> tuple[float, str] | None:
        """Return the overlap and match kind for a document region, or None if it does not match."""
        num_common = lcs_length(self.words, region)
        if num_common < criteria.least_words:
            return None
        overlap = num_common / len(self.words)
        if overlap >= criteria.copy_overlap:
            return overlap, "copy"
        min_common = max(
            criteria.paraphrase_overlap * len(self.question), criteria.least_words
        )
        if num_common >= min_common and _has_common_ngram(
            self.answer, region, len(self.answer)
        ):
            if lcs_length(self.question, region) >= min_common:
                return overlap, "paraphrase"
        if num_common >= (n := criteria.excerpt_words) and _has_common_ngram(
            self.words, region, n
        ):
            return overlap, "excerpt"
        return None


def _has_common_ngram(left: list[int], right: list[int], n: int) -> bool:
    def iter_ngrams(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[shift:] for shift in range(n)))

    return not set(iter_ngrams(left)).isdisjoint(iter_ngrams(right))


def _iter_item_groups(
    benchmark: DataFrame, answer: str | None, criteria: MatchCriteria
) -> Iterator[list[_BenchmarkItem]]:
    """Collect items in groups of about ``group_words`` words, skipping those too short to match."""
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.make_valid_utf8(text()).alias("text"),
        F.make_valid_utf8(F.col(answer).cast("string") if answer else F.lit("")).alias(
            "answer"
        ),
    )
    word_count_expr = r"coalesce(sum(regexp_count(text, r'[\p{L}\p{N}]+')), 0)"
    items, metrics = materialize_with_metrics(items.distinct(), words=word_count_expr)
    num_groups = -(-metrics["words"] // criteria.group_words)
    for group_index in range(num_groups):
        table = items.filter(
            F.pmod(F.xxhash64("*"), F.lit(num_groups)) == group_index
        ).toArrow()
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        rows = zip(
            table["item_id"].to_pylist(), *map(_hash_word_lists, table.columns[1:])
        )
        group = [
            (
                _BenchmarkItem(item_id, words, words, answer_words)
                if answer
                else _BenchmarkItem(
                    item_id, words, words[:-TRAILING_WORDS], words[-TRAILING_WORDS:]
                )
            )
            for item_id, words, answer_words in rows
            if len(words) >= criteria.least_words
        ]
        if group:
            yield group


def _hash_word_lists(texts: pa.ChunkedArray) -> list[list[int]]:
    hashes, offsets = hash_normalized_words(texts.combine_chunks())
    return [hashes[start:end].tolist() for start, end in pairwise(offsets)]


def _blocks_to_batch(blocks: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "cells": to_list_array(
                np.arange(len(blocks) + 1) * BLOCK_WORDS, blocks.ravel()
            )
        }
    )


def _build_search(
    items: list[_BenchmarkItem],
    idf: np.ndarray,
    texts: DataFrame,
    num_blocks: int,
    criteria: MatchCriteria,
) -> LatentSearch:
    words = np.array([word for item in items for word in item.words], np.uint64)
    lengths = [end - start for item in items for start, end in item.pieces()]
    queries, _ = split_into_blocks(words, lengths_to_offsets(np.array(lengths)))
    vocabulary = Vocabulary.of(idf, queries.ravel(), criteria.corpus_terms)
    if criteria.cosine is None:
        criteria = replace(
            criteria,
            cosine=latent.estimate_cosine_threshold(len(queries), criteria.rank),
        )

    spark = texts.sparkSession
    query_df = spark.createDataFrame(pa.Table.from_batches([_blocks_to_batch(queries)]))
    num_tasks = max(
        spark.sparkContext.defaultParallelism, num_blocks // PASSAGES_PER_TASK
    )
    corpus_norm = (CORPUS_WEIGHT * len(queries) / max(num_blocks, len(queries))) ** 0.5
    corpus_df = (
        texts.select("text")
        .coalesce(num_tasks)
        .withColumn("length", F.lit(corpus_norm))
    )
    passages = query_df.coalesce(1).withColumn("length", F.lit(1.0))
    passages = passages.unionByName(corpus_df, allowMissingColumns=True)
    singular_values, basis = latent.randomised_svd(passages, vocabulary, criteria.rank)
    # A component shared by many passages, such as a language's function words, would make them
    # all look similar. Scale it down to the weight of a component unique to one query.
    term_vectors = basis * vocabulary.weight[:, None] / np.maximum(singular_values, 1)
    return LatentSearch(
        vocabulary, term_vectors, queries, criteria.cosine, criteria.share
    )


class _Matcher:
    """Retrieves and verifies candidate matches for one group of benchmark items."""

    def __init__(
        self, items: list[_BenchmarkItem], search: LatentSearch, criteria: MatchCriteria
    ):
        self._items = items
        self._search = search
        self._criteria = criteria
        self._pieces = [
            (item_idx, *chunk)
            for item_idx, item in enumerate(items)
            for chunk in item.pieces()
        ]

    def best_matches(self, hashes: np.ndarray, offsets: np.ndarray) -> list[tuple]:
        """Return ``(row, item_id, overlap, kind)`` for the best match of each item in each text."""
        best, seen = {}, set()
        for row, start, query in self._search.hits(hashes, offsets):
            item_idx, chunk_start, chunk_end = self._pieces[query]
            item = self._items[item_idx]
            # Deduplicate hits that imply roughly the same item position; they cover the same words.
            hit_key = (
                row,
                item_idx,
                (start - chunk_start) // max(BLOCK_WORDS, len(item.words) // 8),
            )
            if hit_key not in seen:
                seen.add(hit_key)
                region = hashes[offsets[row] : offsets[row + 1]][
                    item.reach(start, chunk_start, chunk_end)
                ]
                if match := item.match(region.tolist(), self._criteria):
                    best[row, item_idx] = max(match, best.get((row, item_idx), match))
        return [
            (row, self._items[item_idx].item_id, *match)
            for (row, item_idx), match in best.items()
        ]


def _scan(texts: DataFrame, matchers: Sequence[_Matcher]) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = hash_normalized_words(batch["text"])
            if matches := [
                match for matcher in matchers for match in matcher.best_matches(*words)
            ]:
                rows, item_ids, overlaps, kinds = zip(*matches)
                keys = {
                    name: batch[name].take(list(rows)) for name in ("doc", "version")
                }
                keys["item_id"] = pa.array(item_ids, pa.int64())
                yield pa.record_batch(keys | {"kind": kinds, "overlap": overlaps})

    return texts.mapInArrow(scan_partition, _MATCH_SCHEMA)
