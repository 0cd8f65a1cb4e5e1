import itertools
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanatlas.llm import bpe
from loanatlas.llm.arrays import get_string_bytes
from loanatlas.llm.bpe_automaton import START_STATE, Automaton, Merge
from tests.llm.corpus import (
    TextGenerator,
    assert_handles_empty_input,
    assert_preserves_columns,
    make_documents_df,
    with_conflicting_columns,
)
from tests.tables import make_df, collect_sorted

FRAGMENTS = [
    *"'stdmrevl1!. \n\t\xa0 \x85\x1cé中😀\0",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
    "the",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6
)


def random_vocabulary(rng):
    labels = [bytes([byte]) for byte in range(256)]
    merges = []
    for _ in range(rng.randrange(14)):
        left, right = rng.choices([*b"ab", *range(256, len(labels))], k=2)
        if labels[left] + labels[right] not in labels:
            merges.append(Merge(left, right, len(labels)))
            labels.append(labels[left] + labels[right])
    return labels, merges


def reference_bpe_merge(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(40))
def test_automaton_accepts_and_finds_exactly_the_canonical_tokenizations(seed):
    rng = random.Random(seed)
    labels, merges = random_vocabulary(rng)
    automaton = Automaton.compile(labels, merges)
    for path in map(
        list, itertools.product([*b"ab", *range(256, len(labels))], repeat=3)
    ):
        states = np.append(START_STATE, automaton.target[path[:-1]])
        is_canonical = (
            reference_bpe_merge(b"".join(labels[token] for token in path), merges)
            == path
        )
        assert automaton.has_arc(states, np.array(path)).all() == is_canonical

    words = [
        "".join(rng.choices("aab", k=length)) for length in (*range(1, 60), 150, 400)
    ]
    tokens, offsets = automaton.paths(*get_string_bytes(pa.array(words)))
    paths = [path.tolist() for path in np.split(tokens, offsets[1:-1])]
    assert paths == [reference_bpe_merge(word.encode(), merges) for word in words]


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_token_ids_match_tokenizers_library(tokenizer, library_tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert actual == [encoding.ids for encoding in expected]
    assert tokenizer.decode(ids, offsets).to_pylist() == texts


def test_edge_case_rows_round_trip(spark, tokenizer, library_tokenizer):
    texts = [
        None,
        "",
        " ",
        "it's <|endoftext|>\n\n",
        "ab" * 9_000,
        " " * 3_000 + "x",
        "é" * 500,
    ]
    rows = [
        *enumerate([*texts, TextGenerator(1).prose(100_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(make_documents_df(spark, rows)),
        tokenizer,
        round_trip=True,
    )
    for row in encoded_df.collect():
        assert row.decoded == (dict(rows)[row.doc_id] or "")
        assert (
            row.ids
            == library_tokenizer.encode(row.decoded, add_special_tokens=False).ids
        )
        assert row.n_tokens == len(row.ids)
    assert bpe.decode(encoded_df, tokenizer).filter("text = decoded").count() == len(
        rows
    )
    assert_preserves_columns(encoded_df, ["ids", "n_tokens"])
    assert_handles_empty_input(
        spark, lambda empty_df: bpe.encode(empty_df, tokenizer), encoded_df
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, tokenizer, library_tokenizer
):
    truncated_ids = library_tokenizer.encode("a😀").ids[:-1]
    ids_df = make_df(
        spark,
        "n INT, ids ARRAY<INT>",
        enumerate([None, [], [64, None, -1, 99_999], truncated_ids]),
    )
    texts = [text for _, text in collect_sorted(bpe.decode(ids_df, tokenizer))]
    assert texts == ["", "", "a", library_tokenizer.decode(truncated_ids)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.from_file(
            Path(os.environ[bpe.TOKENIZER_DIR], "word_bpe_49k.json")
        )
