"""Byte-level BPE encoding and decoding using a tokenization automaton.

The automaton is compiled once and serialized with the tasks; its size depends only on the
vocabulary. No shuffle is required.
"""

import json
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_string_array,
    get_string_bytes,
)
from loanatlas.llm.bpe_automaton import Automaton, Merge
from loanatlas.llm.presplit import (
    character_classes,
    character_starts,
    find_word_boundaries,
)
from loanatlas.llm.rows import map_rows, text

TOKENIZER_DIR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Each distinct word is encoded once per batch, so larger batches than usual are more efficient.
ENCODE_BATCH_BYTES = 2 << 20
# Bytes that map to themselves in a vocabulary file; the rest map to code points from 256 up.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Tokenizer:
    """A compiled byte-level BPE tokenizer."""

    automaton: Automaton
    added_tokens: Mapping[str, int]
    classes: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> "Tokenizer":
        """Load and compile a ``tokenizers`` JSON file, by default from ``$TOKENIZER_DIR``."""
        if path is None:
            if TOKENIZER_DIR not in os.environ:
                raise ValueError(
                    f"name a tokenizer file, or its folder in {TOKENIZER_DIR}"
                )
            path = Path(os.environ[TOKENIZER_DIR], DEFAULT_VOCABULARY)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        unprintable = (byte for byte in range(256) if byte not in _PRINTABLE)
        unicode_to_byte = dict(enumerate(unprintable, start=256))
        labels = [b""] * (max((vocabulary | added_tokens).values()) + 1)
        for name, token_id in (vocabulary | added_tokens).items():
            token_text = (
                name if name in added_tokens else name.translate(unicode_to_byte)
            )
            labels[token_id] = token_text.encode(
                "utf-8" if name in added_tokens else "latin-1"
            )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = [
            Merge(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        return cls(Automaton.compile(labels, merges), added_tokens, character_classes())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        data, text_offsets = get_string_bytes(texts)
        word_offsets, added_starts, added_ids = self._split(data, text_offsets)
        words = to_string_array(word_offsets, data).dictionary_encode()
        tokens, offsets = self.automaton.paths(*get_string_bytes(words.dictionary))
        dict_indices = words.indices.to_numpy()
        starts = offsets.take(dict_indices)
        counts = np.diff(offsets).take(dict_indices)
        added_indices = np.searchsorted(word_offsets, added_starts)
        counts[added_indices] = 1
        ids = tokens[concat_ranges(starts, counts)]
        token_offsets = lengths_to_offsets(counts)
        ids[token_offsets[added_indices]] = added_ids
        return ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of token ids into a string."""
        is_known = (ids >= 0) & (ids < len(self.automaton.target))
        data, bounds = self.automaton.spell(
            ids[is_known], lengths_to_offsets(is_known)[offsets]
        )
        raw = data.tobytes()
        spans = zip(bounds.tolist(), bounds[1:].tolist())
        return pa.array(
            [raw[a:b].decode(errors="replace") for a, b in spans], pa.string()
        )

    def _split(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the byte offsets of all words, plus the offsets and ids of added tokens."""
        joined = data.tobytes().decode()
        char_to_byte = character_starts(data)
        bounds = np.searchsorted(char_to_byte, text_offsets)
        starts, ends, ids = self._find_added(joined, bounds.tolist()).T
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        is_boundary = find_word_boundaries(
            code_points, np.concatenate([bounds, starts, ends]), self.classes
        )
        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
        return char_to_byte[np.flatnonzero(is_boundary)], char_to_byte[starts], ids

    def _find_added(self, joined: str, bounds: list[int]) -> np.ndarray:
        matches = []
        if present := [token for token in self.added_tokens if token in joined]:
            pattern = re.compile(
                "|".join(map(re.escape, sorted(present, key=len, reverse=True)))
            )
            matches = [
                (*match.span(), self.added_tokens[match[0]])
                for start, end in zip(bounds, bounds[1:])
                for match in pattern.finditer(joined, start, end)
            ]
        return np.array(matches, np.int64).reshape(-1, 3)


def encode(
    docs_df: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text``, replacing it with token ``ids`` and their count, ``n_tokens``.

    The ids match those of the ``tokenizers`` library without truncation, padding or surrounding
    special tokens; an added token that appears literally in the text is mapped to its own id.
    If ``round_trip`` is true, the ids are also decoded into a ``decoded`` column.

    Rows are encoded independently, so document ids and duplicates have no effect. Null or empty
    text produces no tokens, and invalid UTF-8 is replaced with U+FFFD.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = tokenizer.encode(texts)
        decoded = [tokenizer.decode(ids, offsets)] if round_trip else []
        return [to_list_array(offsets, ids), np.diff(offsets), *decoded]

    result_ddl = "ids array<int>, n_tokens long" + (
        ", decoded string" if round_trip else ""
    )
    valid_text = F.make_valid_utf8(text()).alias("text")
    return map_rows(
        docs_df, [valid_text], encode_batch, result_ddl, ["text"], ENCODE_BATCH_BYTES
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and incomplete
    UTF-8 sequences decode to U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> list:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return [tokenizer.decode(id_lists.flatten().fill_null(-1).to_numpy(), offsets)]

    ids = F.col("ids").cast("array<long>").alias("ids")
    return map_rows(encoded_df, [ids], decode_batch, "text string", ["ids"])


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
