"""Encoding texts with the tokenizers library, without showing it common words again and again."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from salesmart.llm.arrays import (
    BYTE_MASKS,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    pack,
    stable_partition_positions,
    concat_ranges,
    take_rows,
    unpack,
    decode_utf8_lossy,
    sliding_uint64,
)
from salesmart.llm.runtime import kept_between_tasks

# The split pattern of the public lower-casing BPE vocabularies with word ends.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

CACHE_BITS = 21

_CACHE_KEY_WORDS = 3
_MAX_CACHED_IDS = 12
_ENCODE_BATCH_SIZE = 2048


class PreTokenizerFamily(Enum):
    """The ways of splitting a text into words that are known to respect ``cut_fragments``."""

    BYTE_LEVEL = auto()
    LOWER_CASE_WORDS = auto()


def _detect_family(spec: dict) -> PreTokenizerFamily | None:
    def steps(section: str, members: str) -> list[dict]:
        part = spec.get(section)
        found = part.get(members, [part]) if part else []
        return [
            {k: v for k, v in step.items() if k != "trim_offsets"} for step in found
        ]

    for token in spec["added_tokens"]:
        has_rules = any(
            token[rule] for rule in ("single_word", "lstrip", "rstrip", "normalized")
        )
        content = pa.array([token["content"].encode()])
        if has_rules or len(split_fragments(content)[0]) > 1:
            return None
    byte_level = {"type": "ByteLevel", "add_prefix_space": False}
    words = {"type": "Split", "pattern": {"Regex": WORD_PATTERN}, "behavior": "Removed"}
    one_space = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    known = {
        PreTokenizerFamily.BYTE_LEVEL: ([], [byte_level | {"use_regex": True}]),
        PreTokenizerFamily.LOWER_CASE_WORDS: (
            [{"type": "NFC"}, one_space, {"type": "Lowercase"}],
            [words | {"invert": True}, byte_level | {"use_regex": False}],
        ),
    }
    actual = steps("normalizer", "normalizers"), steps("pre_tokenizer", "pretokenizers")
    matching = (family for family, expected in known.items() if expected == actual)
    return None if spec["model"].get("dropout") else next(matching, None)


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizer's JSON file, which travels with the job to the executors."""

    content: str

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read the file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def load(self) -> tuple[Tokenizer, PreTokenizerFamily | None]:
        """The tokenizer without truncation and padding, and its family if that is a known one."""
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer, _detect_family(json.loads(self.content))


def split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where no word, token or normalisation of the known families reaches across.

    That is before ASCII white space that follows something visible, and before sentence punctuation
    that follows a Latin-1 letter. Gives the fragments, and the offsets of each text's among them.
    """
    data, offsets = unpack(texts)
    before, after = data[:-1], data[1:]
    is_visible = before > 32
    # The last byte but one of every non-ASCII white space character is one of these.
    for byte in (0x80, 0x81, 0x9A, 0xC2):
        is_visible[1:] &= before[:-1] != byte
    is_mark = np.zeros(len(after), bool)
    for byte in b".,;:!?":
        is_mark |= after == byte
    is_blank = (after == 32) | (after - np.uint8(9) <= 4)
    is_letter = (before | 32) - np.uint8(97) < 26
    is_letter[1:] |= (before[:-1] == 0xC3) & (before[1:] | 32 != 0xB7)

    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = is_visible & is_blank | is_letter & is_mark
    begins[offsets] = True
    cuts = np.flatnonzero(begins)
    return pack(data, cuts), np.searchsorted(cuts, offsets)


class _FragmentCache:
    """A table of fixed size with the ids of short fragments. Each slot holds the latest."""

    def __init__(self, bits: int, id_type: np.dtype) -> None:
        self._bits = bits
        self._keys = np.zeros((1 << bits, _CACHE_KEY_WORDS), np.uint64)
        self._counts = np.zeros(1 << bits, np.uint8)
        self._ids = np.zeros(_MAX_CACHED_IDS << bits, id_type)

    def _place(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each fragment's key (its very bytes and their number), its slot, and whether it fits."""
        data, offsets = unpack(fragments)
        lengths = np.diff(offsets)
        steps = 8 * np.arange(_CACHE_KEY_WORDS)
        keys = sliding_uint64(data)[
            np.minimum(offsets[:-1, None] + steps, len(data) - 1)
        ]
        keys &= BYTE_MASKS[(lengths[:, None] - steps).clip(0, 8)]
        keys[:, -1] |= lengths.astype(np.uint64) << 56
        slots = (
            mix64(reduce(lambda mixed, word: mix64(mixed) + word, keys.T))
            >> 64 - self._bits
        )
        return keys, slots.view(np.int64), lengths < 8 * _CACHE_KEY_WORDS

    def through(
        self, encode: Callable[[pa.Array], RaggedArray], fragments: pa.Array
    ) -> RaggedArray:
        """The result of ``encode``, which is only asked for the fragments that the table lacks."""
        keys, slots, fits = self._place(fragments)
        known = fits & (self._keys[slots] == keys).all(axis=1)
        counts = self._counts[slots[known]]
        remembered = self._ids[concat_ranges(slots[known] * _MAX_CACHED_IDS, counts)]
        missing = np.flatnonzero(~known)
        fresh, offsets = encode(fragments.take(missing))

        worthy = np.flatnonzero(fits[missing] & (np.diff(offsets) <= _MAX_CACHED_IDS))
        filled, first = np.unique(slots[missing[worthy]], return_index=True)
        ids, bounds = take_rows(fresh, offsets, worthy[first])
        self._keys[filled], self._counts[filled] = keys[
            missing[worthy[first]]
        ], np.diff(bounds)
        self._ids[concat_ranges(filled * _MAX_CACHED_IDS, np.diff(bounds))] = ids

        both = np.append(remembered, fresh), lengths_to_offsets(
            np.append(counts, np.diff(offsets))
        )
        return take_rows(*both, stable_partition_positions(~known))


class Encoder:
    """Gives the library's ids for whole texts, remembering ``2 ** memo_bits`` fragments at most."""

    def __init__(self, file: TokenizerFile, memo_bits: int = CACHE_BITS) -> None:
        self._tokenizer, self._family = file.load()
        self._memo = _FragmentCache(
            memo_bits, np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        strings = decode_utf8_lossy(texts)
        ids = array("I")
        lengths = []
        for first in range(0, len(strings), _ENCODE_BATCH_SIZE):
            some = (
                strings[first : first + _ENCODE_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                lengths.append(len(encoding))
        return np.array(ids, "<u4"), lengths_to_offsets(lengths)

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """The ids of each text followed by ``end_id``, flat, and the offsets of the texts."""
        if self._family is None:
            ids, offsets = self._encode_each(texts)
        else:
            fragments, firsts = split_fragments(texts)
            numbered = fragments.dictionary_encode()
            distinct = self._memo.through(self._encode_each, numbered.dictionary)
            ids, offsets = take_rows(*distinct, numbered.indices.to_numpy())
            offsets = offsets[firsts]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@kept_between_tasks
def encoder_for(file: TokenizerFile) -> Encoder:
    """This process's encoder for a file, so that later tasks gain from what it remembers."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
    return Encoder(file)
