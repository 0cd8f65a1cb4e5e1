"""Near-duplicate line removal using an exact set-similarity join.

1. Count word frequencies in a fixed-size hash table. Any fixed token order gives the same result;
   rarest first gives the shortest posting lists.
2. Deduplicate lines with identical word sets, keeping the first, before and after a shuffle.
3. Index the remaining lines' prefixes by token and filter them (:mod:`.prefix_filter`).
4. Verify each line against its best candidates first, since one earlier match is enough. This
   resolves large clusters of near-duplicates with only a few pairs per line.
5. Join the unresolved lines with all their candidates so that no match is missed.

Verification compares the actual words of both lines, not their hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.kernels.arrays import coalesce_batches
from loanatlas.llm import prefix_filter
from loanatlas.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    to_string_array,
    get_string_bytes,
)
from loanatlas.llm.minhash import fingerprint_sets
from loanatlas.llm.parcels import group_by_key, pack, to_records, unpack_all
from loanatlas.llm.prefix_filter import NO_PARTNER, POSTING, TOKENS_PER_SLACK, LineSets
from loanatlas.llm.rows import (
    bind_once,
    document_key,
    slice_batches,
    text,
    join_document_results,
)
from loanatlas.llm.steps import distilled
from loanatlas.llm.sums import count_hash_buckets
from loanatlas.llm.words import has_word, extract_words
from loanatlas.operators.skew import skew_join
from loanatlas.scratch import materialize, materialize_with_metrics

# Number of postings a task filters at a time, and number of bytes it splits into shards at a time.
SHARD_POSTINGS = 500_000
_PARTITION_BYTES = 6 << 20
# Number of top candidates verified per line before falling back to all of its candidates.
INITIAL_ATTEMPTS = 3

_DOCUMENT_KEY_COLUMNS = ["doc", "version"]
_LINE_SCHEMA = (
    "set_high long, set_low long, doc long, version long, line int, size int, "
    "bits_high long, bits_low long, prefix binary"
)
_CANDIDATE_SCHEMA = (
    "token long, line_id long, doc long, size int, position int, bits_high long, bits_low long, "
    "partner long, distance int, open boolean"
)


def remove_similar_lines(
    docs: DataFrame, percent: int = 80, cells: int = 1 << 21
) -> DataFrame:
    """Remove lines with at least ``percent`` word-level Jaccard similarity to an earlier line.

    Lines are split on line feeds and words on ASCII whitespace; only A-Z are lowercased. Lines are
    ordered by document ID, then by position in the document. All comparisons use the original
    input. The result has the duplicate lines removed from ``text``, and adds ``n_lines`` (the
    number of input lines containing a word) and ``n_removed``.

    Lines without words are kept, and null text stays null. Null IDs sort last. Different texts
    with the same ID are ordered by hash, and identical rows produce identical results.
    ``cells`` is the number of hash buckets for word counts and only affects performance.
    """
    if not 2 <= percent <= 100:
        raise ValueError("percent must lie between 2 and 100")
    texts = docs.select(*document_key(), text())

    def find_retained_lines() -> DataFrame:
        unique_lines, num_postings = _deduplicate_word_sets(texts, percent, cells)
        candidates = materialize(_find_candidates(unique_lines, num_postings, percent))
        duplicate_ids = _find_duplicate_line_ids(
            candidates,
            materialize(_get_candidate_contents(texts, unique_lines, candidates)),
            percent,
        )
        retained_lines = unique_lines.join(duplicate_ids, "line_id", "left_anti")
        return retained_lines.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
            F.collect_list("line").alias("lines")
        )

    return join_document_results(
        docs, distilled(docs.sparkSession, find_retained_lines), _rewrite_text
    )


def _deduplicate_word_sets(
    texts: DataFrame, percent: int, cells: int
) -> tuple[DataFrame, int]:
    """Return the earliest line per word set, with a ``line_id``, and the total posting count."""

    def get_word_buckets(batch: pa.Array) -> np.ndarray:
        return (prefix_filter.hash_words(batch)[1] % cells).view(np.int64)

    levels = prefix_filter.quantize_frequencies(
        count_hash_buckets(texts, get_word_buckets, cells)
    )
    lines = texts.mapInArrow(
        partial(_compute_line_signatures, levels, percent), _LINE_SCHEMA
    )
    earliest = F.min(F.struct(lines.columns[2:])).alias("first")
    unique_lines = lines.groupBy("set_high", "set_low").agg(earliest)
    unique_lines, metrics = materialize_with_metrics(
        unique_lines.select(
            F.monotonically_increasing_id().alias("line_id"), "first.*"
        ),
        postings="coalesce(sum(length(prefix) DIV 8), 0)",
    )
    return unique_lines, metrics["postings"]


def _compute_line_signatures(
    levels: np.ndarray, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in _LINE_SCHEMA.split(", ")]
    for batch in slice_batches(batches):
        line_sets = LineSets.of(batch["text"], levels)
        lengths = line_sets.prefix_lengths(percent)
        prefixes = line_sets.tokens[concat_ranges(line_sets.offsets[:-1], lengths)]
        columns = [
            *fingerprint_sets(line_sets.tokens, line_sets.offsets),
            *(batch[name].take(line_sets.text) for name in _DOCUMENT_KEY_COLUMNS),
            line_sets.line.astype(np.int32),
            np.diff(line_sets.offsets).astype(np.int32),
            *line_sets.bitmaps(),
            to_string_array(8 * lengths_to_offsets(lengths), prefixes).view(
                pa.binary()
            ),
        ]
        yield pa.record_batch(columns, names)


def _find_candidates(unique_lines: DataFrame, postings: int, percent: int) -> DataFrame:
    num_shards = (
        postings // SHARD_POSTINGS
        + unique_lines.sparkSession.sparkContext.defaultParallelism
    )

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(
            slice_batches(batches, "prefix", least=0), _PARTITION_BYTES
        ):
            data, offsets = get_string_bytes(batch["prefix"].view(pa.string()))
            line_indices = get_parent_indices(offsets := offsets // 8)
            shared_columns = set(POSTING.names) & set(batch.column_names)
            entries = to_records(
                POSTING,
                token=data.view(np.int64),
                position=np.arange(len(line_indices)) - offsets[line_indices],
                **{
                    name: batch[name].to_numpy()[line_indices]
                    for name in shared_columns
                },
            )
            by_shard = group_by_key(
                prefix_filter.assign_shards(entries, num_shards, SHARD_POSTINGS),
                entries,
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "parcel": pack(group)} for shard, group in by_shard]
            )

    def filter_shard(shard_table: pa.Table) -> pa.Table:
        entries = unpack_all(shard_table["parcel"], POSTING)
        return pa.table(
            prefix_filter.filter_candidate_postings(entries, percent, SHARD_POSTINGS)
        )

    packed_postings = unique_lines.drop("version", "line").mapInArrow(
        partition_postings, "shard long, parcel binary"
    )
    return packed_postings.groupBy("shard").applyInArrow(
        filter_shard, _CANDIDATE_SCHEMA
    )


def _get_candidate_contents(
    texts: DataFrame, unique_lines: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the position (``place``) and ``content`` of each candidate line."""
    candidates_by_doc = (
        unique_lines.join(
            candidates.select("line_id").distinct(), "line_id", "left_semi"
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("line_id", "line")).alias("wanted"))
    )

    def add_content(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda entry: entry.withField("content", lines[entry["line"]])
        )

    return (
        texts.join(candidates_by_doc, _DOCUMENT_KEY_COLUMNS)
        .dropDuplicates(_DOCUMENT_KEY_COLUMNS)
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            F.inline(bind_once(F.split("text", "\n"), add_content)),
        )
        .select(
            "line_id",
            F.struct(*_DOCUMENT_KEY_COLUMNS, "line").alias("place"),
            "content",
        )
    )


def _find_duplicate_line_ids(
    candidates: DataFrame, contents: DataFrame, percent: int
) -> DataFrame:
    """Return the ``line_id`` of each line that is a near-duplicate of an earlier one."""
    ranked_partners = F.array_distinct(
        F.sort_array(F.collect_set(F.struct("distance", "partner"))).partner
    )
    top_pairs = (
        candidates.filter(F.col("partner") != NO_PARTNER)
        .groupBy("line_id")
        .agg(F.slice(ranked_partners, 1, INITIAL_ATTEMPTS).alias("partners"))
        .select("line_id", F.explode("partners").alias("partner"))
    )
    confirmed_ids = materialize(_verify_pairs(top_pairs, contents, percent))

    def to_join_side(postings: DataFrame, alias: str) -> DataFrame:
        return postings.select("token", F.struct(*POSTING.names[1:]).alias(alias))

    unresolved = candidates.filter("open").join(confirmed_ids, "line_id", "left_anti")
    token_matches = skew_join(
        to_join_side(candidates, "other"),
        to_join_side(unresolved, "one"),
        ["token"],
        "inner",
        "other.doc <= one.doc AND other.line_id != one.line_id AND "
        + prefix_filter.may_be_similar("one", "other", percent),
    )
    slack = F.expr(f"min(least(one.size, other.size)) DIV {TOKENS_PER_SLACK}")
    remaining_pairs = (
        token_matches.groupBy(
            F.col("one.line_id").alias("line_id"),
            F.col("other.line_id").alias("partner"),
        )
        .agg((F.count("*") > slack).alias("often_enough"))
        .filter("often_enough")
    )
    return confirmed_ids.union(
        _verify_pairs(remaining_pairs.drop("often_enough"), contents, percent)
    )


def _verify_pairs(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Return the later line's ID for each similar pair. The ``partner`` join key may be skewed."""
    partners = contents.toDF("partner", "partner_place", "partner_content")
    joined_pairs = skew_join(pairs, partners, ["partner"], "inner").join(
        contents, "line_id"
    )

    def is_similar(sets: Column) -> Column:
        intersection_size = F.size(F.array_intersect(sets[0], sets[1])).cast("long")
        total_size = F.size(sets[0]).cast("long") + F.size(sets[1])
        return (100 + percent) * intersection_size >= percent * total_size

    word_sets = F.array(
        *(_word_set(F.col(name)) for name in ("content", "partner_content"))
    )
    later_line_id = F.expr("IF(place > partner_place, line_id, partner) AS line_id")
    return joined_pairs.filter(bind_once(word_sets, is_similar)).select(later_line_id)


def _word_set(line: Column) -> Column:
    lowercased = F.translate(
        line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.array_distinct(extract_words(lowercased))


def _rewrite_text(found: Column) -> Column:
    retained_indices = F.coalesce(found["lines"], F.array().cast("array<int>"))

    def filter_lines(lines: Column) -> Column:
        blank_indices = F.array_compact(
            F.transform(lines, lambda line, i: F.when(~has_word(line), i))
        )
        return bind_once(
            F.sort_array(F.concat(retained_indices, blank_indices)),
            partial(build_result, lines),
        )

    def build_result(lines: Column, output_indices: Column) -> Column:
        num_removed = F.coalesce(
            F.array_size(lines) - F.array_size(output_indices), F.lit(0)
        ).cast("long")
        return F.struct(
            F.array_join(F.transform(output_indices, lambda i: lines[i]), "\n").alias(
                "text"
            ),
            (F.size(retained_indices) + num_removed).alias("n_lines"),
            num_removed.alias("n_removed"),
        )

    return bind_once(F.split(text(), "\n"), filter_lines)
