"""Tests for the array helpers shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanatlas.llm.parcels import pack, unpack
from loanatlas.llm.prefix_filter import POSTING
from loanatlas.llm.rows import slice_batches
from loanatlas.llm.words import Words
from tests.llm.corpus import words

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\r\x0b\x0c\x00\x1c\xa0é😀", max_size=60), max_size=8
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_and_hashes_them_consistently_without_collisions(texts):
    parsed = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    decoded = [
        parsed.data[start:end].tobytes().decode()
        for start, end in zip(parsed.starts, parsed.ends)
    ]
    assert decoded == [word for text in texts for word in words(text)]
    assert np.diff(parsed.offsets).tolist() == [len(words(text)) for text in texts]
    hashes = parsed.hashes().tolist()
    assert len(set(zip(decoded, hashes))) == len(set(decoded)) == len(set(hashes))


def test_long_word_hashes_depend_on_chunk_order():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    text = f"{a}{b} {b}{a} {c}{a}{b} {c}{b}{a} {a} {a}\0"
    assert len(set(Words.of(pa.array([text])).hashes())) == 6


def test_pack_unpack_round_trip():
    records = np.frombuffer(
        np.random.default_rng(0).bytes(500 * POSTING.itemsize), POSTING
    )
    for view in (records, records[::3], records[:1], records[:0], records["size"]):
        assert np.array_equal(unpack(pack(view), view.dtype), view)


def test_slice_batches_preserves_rows_and_order():
    texts = ["x" * 3_000, None, "", "y" * 50_000, "z"] * 4
    batches = list(slice_batches([pa.record_batch({"text": texts})], size=10_000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(batch.nbytes for batch in batches) < 61_000
