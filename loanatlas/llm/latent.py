"""Latent semantic indexing of TF-IDF passages, with cosine similarity search.

The latent space is fitted by randomised SVD (Halko, Martinsson and Tropp, "Finding structure with
randomness", 2011). The passage matrix stays distributed: each partition multiplies its own rows
by a thin matrix, and only the sum of those products, a terms-by-rank matrix, is collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanatlas.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    run_start_mask,
)
from loanatlas.llm.parcels import group_by_key
from loanatlas.llm.rows import slice_batches
from loanatlas.llm.sums import aggregate_array, count_hash_buckets
from loanatlas.llm.words import Words, alphanumeric

# Texts are split into blocks of this many words. A search passage spans two blocks, so any word
# sequence up to one block long is fully contained in some passage.
BLOCK_WORDS = 32
# Words are hashed into this many buckets. Bucket 0 is reserved for padding a text's last block.
NUM_HASH_BUCKETS = 1 << 22
PADDING = 0
OVERSAMPLING = 16
POWER_ITERATIONS = 1
# Passages per batch for projection, query comparison and Gram product accumulation, respectively.
_ROW_BATCH_SIZE = 256
_PASSAGE_BATCH_SIZE = 4096
_FIT_BATCH_SIZE = 8192


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, ignoring case and punctuation."""
    words = Words.of(pc.utf8_lower(texts), alphanumeric)
    return words.hashes(), words.offsets


def split_into_blocks(
    hashes: np.ndarray, offsets: np.ndarray, least: int = 0
) -> tuple[np.ndarray, ...]:
    """Return padded blocks of hash buckets, ``least`` or more per text, and per-text offsets."""
    word_counts = np.diff(offsets)
    block_offsets = lengths_to_offsets(
        np.maximum(-(-word_counts // BLOCK_WORDS), least)
    )
    buckets = np.full(block_offsets[-1] * BLOCK_WORDS, PADDING, np.int32)
    buckets[concat_ranges(block_offsets[:-1] * BLOCK_WORDS, word_counts)] = np.maximum(
        hashes & NUM_HASH_BUCKETS - 1, 1
    )
    return buckets.reshape(-1, BLOCK_WORDS), block_offsets


def compute_idf(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Return the block-level IDF of each hash bucket and the total number of blocks."""

    def get_block_buckets(texts: pa.Array) -> np.ndarray:
        # Pad every block so that the padding bucket's count equals the number of blocks.
        buckets = np.sort(
            np.pad(
                split_into_blocks(*hash_normalized_words(texts))[0], ((0, 0), (1, 0))
            )
        ).ravel()
        return buckets[run_start_mask(buckets)]

    counts = count_hash_buckets(docs, get_block_buckets, NUM_HASH_BUCKETS)
    smoothed = 1 + counts.astype(np.float32)
    return np.log(smoothed[PADDING] / smoothed) + 1, int(counts[PADDING])


@dataclass(frozen=True)
class Vocabulary:
    """Sorted term hash buckets (``cells``) and their ``weight``. Term 0 is out-of-vocabulary."""

    cells: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls, idf: np.ndarray, required_buckets: np.ndarray, top_k: int
    ) -> "Vocabulary":
        """Build a vocabulary from ``required_buckets`` and the ``top_k`` most frequent buckets."""
        frequent = np.argpartition(idf, top_k)[:top_k]
        buckets = np.union1d(
            np.append(required_buckets, PADDING), frequent[idf[frequent] < idf.max()]
        )
        return cls(buckets, np.where(buckets == PADDING, 0, idf[buckets]))

    @cached_property
    def term(self) -> np.ndarray:
        """Lookup table from hash bucket to term ID. Built per task because it is mostly zeros."""
        term_ids = np.zeros(NUM_HASH_BUCKETS, np.min_scalar_type(len(self.cells)))
        term_ids[self.cells] = np.arange(len(self.cells))
        return term_ids


def randomised_svd(
    passages: DataFrame, vocabulary: Vocabulary, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage matrix's top singular values and right singular vectors (as columns).

    Each matrix row is the TF-IDF vector of a passage's ``cells``, scaled to an L2 norm of
    ``length``. A row of ``passages`` may supply ``text`` instead, giving one matrix row per block.
    """

    def multiply_gram(thin_matrix: np.ndarray) -> np.ndarray:
        weighted = thin_matrix * vocabulary.weight[:, None]

        def accumulate(product: np.ndarray, batch: pa.RecordBatch) -> None:
            for blocks, norms in _iter_blocks(batch):
                for start in range(0, len(blocks), _FIT_BATCH_SIZE):
                    rows = slice(start, start + _FIT_BATCH_SIZE)
                    terms = vocabulary.term.take(blocks[rows])
                    _add_gram_product(
                        product, terms, norms[rows], vocabulary.weight, weighted
                    )

        return (
            aggregate_array(passages, accumulate, thin_matrix.shape, np.float32)
            * vocabulary.weight[:, None]
        )

    shape = len(vocabulary.weight), rank + OVERSAMPLING
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.qr(multiply_gram(basis)).Q
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ multiply_gram(basis))
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max())[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


def _iter_blocks(passages: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of hash buckets from ``cells`` or ``text``, with each block's target norm."""
    prehashed = passages.filter(passages["cells"].is_valid())
    yield prehashed["cells"].flatten().to_numpy().reshape(-1, BLOCK_WORDS), prehashed[
        "length"
    ].to_numpy()
    if "text" in passages.schema.names:
        for batch in slice_batches([passages]):
            blocks, block_offsets = split_into_blocks(
                *hash_normalized_words(batch["text"])
            )
            yield blocks, batch["length"].to_numpy()[get_parent_indices(block_offsets)]


def _add_gram_product(
    product: np.ndarray,
    terms: np.ndarray,
    target_norms: np.ndarray,
    weight: np.ndarray,
    term_vectors: np.ndarray,
) -> None:
    """Add each row's scaled vector to the ``product`` entry of every term in that row, in place.

    The cost scales with the number of words, regardless of vocabulary size.
    """
    order = np.argsort(terms.ravel(), kind="stable")
    order = order[weight.take(terms.take(order)) > 0]
    term_ids = terms.take(order)
    row_ids = order // BLOCK_WORDS
    entry_starts = np.flatnonzero(run_start_mask(term_ids, row_ids))
    tfidf = np.diff(entry_starts, append=len(term_ids)) * weight[term_ids[entry_starts]]
    squared_norms = np.bincount(row_ids[entry_starts], tfidf**2, len(terms))
    vectors = _sum_term_vectors(term_vectors, terms)
    vectors *= (target_norms**2 / np.maximum(squared_norms, 1e-24)).astype(
        np.float32
    )[:, None]
    term_starts = np.flatnonzero(run_start_mask(term_ids))
    # Sum terms with the same occurrence count in one vectorised operation.
    for count, group_starts in group_by_key(
        np.diff(term_starts, append=len(term_ids)), term_starts
    ):
        term_rows = row_ids[group_starts + np.arange(count)[:, None]]
        product[term_ids[group_starts]] += vectors.take(term_rows, axis=0).sum(axis=0)


def _sum_term_vectors(term_vectors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Sum the term vectors for each row of ``terms``."""
    vectors = np.zeros((len(terms), term_vectors.shape[1]), np.float32)
    for start in range(0, len(terms), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        for column in terms[rows].T:
            vectors[rows] += term_vectors.take(column, axis=0)
    return vectors


def estimate_cosine_threshold(num_queries: int, rank: int) -> float:
    """Estimate a cosine similarity that an unrelated passage rarely reaches with any query."""
    return (2 * np.log(8 * num_queries) / rank) ** 0.5


class SearchHit(NamedTuple):
    """A passage similar to a query, identified by its text index and starting word offset."""

    text: int
    start: int
    query: int


@dataclass(frozen=True)
class LatentSearch:
    """Similarity search for a set of queries in a latent space.

    A passage is a hit if its cosine similarity to a query is at least ``cosine`` and its scalar
    projection onto the query is at least ``share`` times the query's norm. The second condition
    rejects passages whose direction is determined by a single word.
    """

    vocabulary: Vocabulary
    term_vectors: np.ndarray
    queries: np.ndarray
    cosine: float
    share: float

    def project(self, blocks: np.ndarray) -> np.ndarray:
        """Project each block of hash buckets into the latent space."""
        return _sum_term_vectors(self.term_vectors, self.vocabulary.term.take(blocks))

    def hits(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[SearchHit]:
        """Compare every passage in the given texts with every query and yield the hits."""
        blocks, block_offsets = split_into_blocks(hashes, offsets, least=2)
        passage_starts = concat_ranges(block_offsets[:-1], np.diff(block_offsets) - 1)
        text_indices = get_parent_indices(block_offsets)
        queries = self.project(self.queries)
        query_norms = np.maximum(np.linalg.norm(queries, axis=1), 1e-6)
        for starts in np.split(
            passage_starts,
            range(_PASSAGE_BATCH_SIZE, len(passage_starts), _PASSAGE_BATCH_SIZE),
        ):
            block_vectors = self.project(blocks[starts[0] : starts[-1] + 2])
            passages = (
                block_vectors[starts - starts[0]]
                + block_vectors[starts - starts[0] + 1]
            )
            projection_ratios = passages @ (queries.T / query_norms**2)
            passage_idx, query_idx = np.divmod(
                np.flatnonzero(projection_ratios >= self.share), len(queries)
            )
            projections = (
                projection_ratios[passage_idx, query_idx] * query_norms[query_idx]
            )
            is_hit = (
                projections
                >= self.cosine * np.linalg.norm(passages, axis=1)[passage_idx]
            )
            block_idx = starts[passage_idx[is_hit]]
            word_offsets = (
                block_idx - block_offsets[text_indices[block_idx]]
            ) * BLOCK_WORDS
            yield from map(
                SearchHit,
                text_indices[block_idx].tolist(),
                word_offsets.tolist(),
                query_idx[is_hit].tolist(),
            )
