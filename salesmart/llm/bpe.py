"""Byte-pair encoding and decoding with a compiled lexicon of a corpus's frequent words.

Spark counts words across the whole corpus, and the most frequent are compiled with their token ids
into a transducer that executors memory-map. All other words fall back to exact BPE merging, so the
token ids match the tokenizers library regardless of the lexicon's contents.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    pack,
    pack_lists,
    stable_partition_positions,
    take_rows,
    unpack,
)
from salesmart.llm.merges import MergeTable, byte_to_unicode_table
from salesmart.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    write_shared_file,
    ensure_parallelism,
)
from salesmart.llm.tokenizing import PreTokenizerFamily, TokenizerFile, split_fragments
from salesmart.llm.transducer import Lexicon, compile_lexicon

LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_BYTES = 48

# Latin and Cyrillic letters that are unchanged by normalisation and stable across Unicode versions.
_SIMPLE_LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿА-я]+"
_SIMPLE_FRAGMENT_PATTERNS = {
    PreTokenizerFamily.BYTE_LEVEL: rf"\A ?(?:{_SIMPLE_LETTERS_PATTERN}|[.,;:!?]+)\z",
    PreTokenizerFamily.LOWER_CASE_WORDS: rf"\A[\t-\r ]*(?:{_SIMPLE_LETTERS_PATTERN}|[.,;:!?]+)\z",
}

# This byte never occurs in valid UTF-8, so it is a safe prefix for marking added tokens.
_ADDED_TOKEN_MARKER = b"\xff"
_MAX_COUNTED_WORDS = 1_000_000


class Vocabulary:
    """Pre-tokenization, BPE encoding and decoding as defined by a tokenizer file."""

    def __init__(self, file: TokenizerFile) -> None:
        self._tokenizer, self._family = file.load()
        if self._family is None:
            raise ValueError("The tokenizer splits its words in an unsupported way")
        spec = json.loads(file.content)
        self.merges = MergeTable(spec["model"])
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.added_words = {
            _ADDED_TOKEN_MARKER + text.encode(): (token_id,)
            for text, token_id in added_tokens.items()
        }
        alternation = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({alternation or '(?!)'})")
        self._to_bytes = {
            ord(character): byte
            for byte, character in enumerate(byte_to_unicode_table())
        }

        decoder = (spec["decoder"] or {}).get("type")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {decoder} is not supported")
        token_to_bytes, self._separator = (
            (self._raw, b"") if decoder else (str.encode, b" ")
        )
        bytes_by_id = {
            token_id: token_to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token_id: text.encode() for text, token_id in added_tokens.items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )

    def _raw(self, token: str) -> bytes:
        return token.translate(self._to_bytes).encode("latin-1")

    def _split_unusual(self, fragment: bytes) -> list[bytes]:
        """Split a fragment into words using the tokenizer's own normalizer and pre-tokenizer."""
        words, normalizer = [], self._tokenizer.normalizer
        for index, text in enumerate(
            self._added_pattern.split(fragment.decode(errors="replace"))
        ):
            if index % 2:
                words.append(_ADDED_TOKEN_MARKER + text.encode())
            else:
                normalized = normalizer.normalize_str(text) if normalizer else text
                pre_tokens = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                words.extend(self._raw(word) for word, _ in pre_tokens)
        return words

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct words, each occurrence's index into them, and per-text offsets."""
        fragments, text_offsets = split_fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        distinct_fragments = dict_encoded.dictionary.view(pa.string())
        is_simple = pc.match_substring_regex(
            distinct_fragments, _SIMPLE_FRAGMENT_PATTERNS[self._family]
        )
        simple_words = distinct_fragments.filter(is_simple)
        if self._family is PreTokenizerFamily.LOWER_CASE_WORDS:
            simple_words = pc.utf8_lower(pc.ascii_ltrim_whitespace(simple_words))
        is_complex = ~is_simple.to_numpy(zero_copy_only=False)
        complex_splits = list(
            map(
                self._split_unusual,
                dict_encoded.dictionary.filter(is_complex).to_pylist(),
            )
        )

        complex_words = pa.array(chain.from_iterable(complex_splits), pa.binary())
        words = pa.concat_arrays(
            [simple_words.cast(pa.binary()), complex_words]
        ).dictionary_encode()
        bounds = np.append(
            np.arange(len(simple_words)),
            len(simple_words) + lengths_to_offsets(list(map(len, complex_splits))),
        )
        positions = stable_partition_positions(is_complex)[
            dict_encoded.indices.to_numpy()
        ]
        word_indices, offsets = take_rows(words.indices.to_numpy(), bounds, positions)
        return words.dictionary, word_indices, offsets[text_offsets]

    def encode(self, texts: pa.Array, lexicon: Lexicon) -> pa.Array:
        """Encode each text as token ids packed into little-endian 32-bit integers."""
        words, word_indices, text_offsets = self.split(texts)
        in_lexicon, lexicon_ids, lexicon_offsets = lexicon.look_up(words)
        merged_ids, merged_offsets = self.merges.encode(words.filter(~in_lexicon))
        bounds = np.append(lexicon_offsets[:-1], len(lexicon_ids) + merged_offsets)
        positions = stable_partition_positions(~in_lexicon)[word_indices]
        ids, offsets = take_rows(np.append(lexicon_ids, merged_ids), bounds, positions)
        return pack(ids, offsets[text_offsets])

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row's ids to bytes, skipping unknown ids as the tokenizers library does."""
        ids, offsets = unpack(encoded, np.dtype("<u4"))
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(pack_lists(tokens.drop_null(), offsets), self._separator)


_get_cached_vocabulary = lru_cache(maxsize=1)(Vocabulary)


def _count_words(batches: Batches, file: Broadcast) -> Batches:
    """Pre-aggregate word counts within the task, so each flush emits one row per distinct word."""
    vocabulary = _get_cached_vocabulary(file.value)
    partial_counts = []

    def merge_counts() -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    for chunk in split_batches(batches):
        words, word_indices, _ = vocabulary.split(chunk["text"])
        counts = pa.table(
            {"word": words, "count": np.bincount(word_indices, minlength=len(words))}
        )
        partial_counts.append(
            counts.filter(
                pc.less_equal(pc.binary_length(words), MAX_LEXICON_WORD_BYTES)
            )
        )
        if sum(map(len, partial_counts)) > _MAX_COUNTED_WORDS:
            yield from merge_counts()
            partial_counts.clear()
    if partial_counts:
        yield from merge_counts()


def _encode_batches(batches: Batches, codec: BytePairCodec, decode: bool) -> Batches:
    vocabulary = _get_cached_vocabulary(codec.file.value)
    lexicon = Lexicon(SparkFiles.get(codec.lexicon))
    for chunk in split_batches(batches):
        ids = vocabulary.encode(chunk["text"], lexicon)
        decoded = {"decoded": vocabulary.decode(ids)} if decode else {}
        yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids, **decoded})


def _decode_batches(batches: Batches, file: Broadcast) -> Batches:
    vocabulary = _get_cached_vocabulary(file.value)
    for chunk in split_batches(batches, "ids"):
        decoded = vocabulary.decode(chunk["ids"])
        yield pa.record_batch({"doc_id": chunk["doc_id"], "decoded": decoded})


def _with_valid_utf8(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))


@dataclass(frozen=True)
class BytePairCodec:
    """A tokenizer and compiled lexicon distributed to the executors, reusable on any corpus."""

    file: Broadcast
    lexicon: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer: TokenizerFile,
        lexicon_words: int = LEXICON_WORDS,
    ) -> BytePairCodec:
        """Compile a lexicon of the ``lexicon_words`` most frequent words in the ``text`` column."""
        spark = docs.sparkSession
        vocabulary = _get_cached_vocabulary(tokenizer)
        tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer)
        count_fn = partial(_count_words, file=tokenizer_broadcast)
        partial_counts = map_batches(
            ensure_parallelism(select_id_and_text(docs)),
            count_fn,
            "word binary, count long",
        )
        word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        top_words = (
            word_counts.orderBy(F.desc("count"), "word")
            .limit(lexicon_words)
            .toArrow()["word"]
        )
        ids = map(tuple, pack_lists(*vocabulary.merges.encode(top_words)).to_pylist())
        entries = (
            dict(zip(top_words.to_pylist(), ids, strict=True)) | vocabulary.added_words
        )
        lexicon_path = write_shared_file(spark, ".lexicon", compile_lexicon(entries))
        spark.sparkContext.addFile(lexicon_path)
        return cls(tokenizer_broadcast, lexicon_path.rpartition("/")[2])

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text``, returning ``doc_id`` and ``ids`` packed as little-endian uint32.

        No special tokens are added, and nothing is truncated or padded. Null or empty text yields
        no token ids. Rows with a null or duplicate ``doc_id`` are still encoded. Other columns are
        ignored, and empty input returns an empty DataFrame.
        """
        encode_fn = partial(_encode_batches, codec=self, decode=False)
        return map_batches(
            ensure_parallelism(select_id_and_text(docs)),
            encode_fn,
            "doc_id long, ids binary",
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids``, returning ``doc_id`` and the ``decoded`` text, including special tokens.

        Null ``ids`` decode to an empty string.
        """
        ids_df = encoded.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids"
        )
        decode_fn = partial(_decode_batches, file=self.file)
        return _with_valid_utf8(
            map_batches(ids_df, decode_fn, "doc_id long, decoded binary")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single pass, returning ``doc_id``, ``ids`` and ``decoded``."""
        round_trip_fn = partial(_encode_batches, codec=self, decode=True)
        schema = "doc_id long, ids binary, decoded binary"
        return _with_valid_utf8(
            map_batches(
                ensure_parallelism(select_id_and_text(docs)), round_trip_fn, schema
            )
        )
