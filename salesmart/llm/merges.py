"""Exact BPE merging: always merge the lowest-ranked pair, taking the leftmost on ties."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from salesmart.llm.arrays import lengths_to_offsets, concat_ranges, unpack

# Words up to this many bytes are merged in vectorised batches; longer ones individually with a heap.
SHORT_WORD_BYTES = 48


def byte_to_unicode_table() -> list[str]:
    """Map each byte to its byte-level BPE character: itself if printable, else one from U+0100 up."""
    fallback_codepoints = iter(range(256, 512))
    is_printable = (
        33 <= byte <= 126 or (byte >= 161 and byte != 173) for byte in range(256)
    )
    return [
        chr(byte if printable else next(fallback_codepoints))
        for byte, printable in enumerate(is_printable)
    ]


class MergeTable:
    """The merge table of a byte-level BPE model, from the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        alphabet = [
            char + suffix
            for suffix in ("", word_suffix)
            for char in byte_to_unicode_table()
        ]
        has_unsupported_options = model.get("continuing_subword_prefix") or model.get(
            "ignore_merges"
        )
        if (
            model["type"] != "BPE"
            or has_unsupported_options
            or not vocabulary.keys() >= set(alphabet)
        ):
            raise ValueError(
                "Only plain BPE models with a token for every byte are supported"
            )
        self._inner, self._last = np.array(
            [vocabulary[token] for token in alphabet]
        ).reshape(2, -1)

        self._ranks, merged_ids = {}, []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[vocabulary[left] << 32 | vocabulary[right]] = rank
            merged_ids.append(vocabulary[left + right])
        self._results = np.array(merged_ids, np.int64)
        self._pairs = pd.Index(list(self._ranks), np.int64)
        self._pair_ranks = np.array([*self._ranks.values(), len(merged_ids)])

    def _merge_once(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply one merge to equal-length words. Return a mask of those merged and their symbols."""
        pairs = words[:, :-1] << 32 | words[:, 1:]
        ranks = self._pair_ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )
        positions = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(words)), positions]
        has_merge = min_ranks < len(self._results)
        words = words[has_merge]
        positions = positions[has_merge]
        merged = np.where(
            np.arange(pairs.shape[1]) < positions[:, None], words[:, :-1], words[:, 1:]
        )
        merged[np.arange(len(words)), positions] = self._results[min_ranks[has_merge]]
        return has_merge, merged

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        symbols = [*symbols, None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int]] = []

        def get_pair_rank(pos: int) -> int | None:
            if symbols[pos] is None or symbols[next_pos[pos]] is None:
                return None
            return self._ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := get_pair_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(*range(len(symbols)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._results[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidates(prev_pos[pos], pos)
        return [symbol for symbol in symbols if symbol is not None]

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as flat token ids and per-word offsets. Every word must be non-empty."""
        data, offsets = unpack(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        symbols = self._inner[data]
        counts = lengths.copy()
        symbols[offsets[1:] - 1] = self._last[data[offsets[1:] - 1]]
        for row in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            ids = self._merge_long(symbols[starts[row] : offsets[row + 1]].tolist())
            symbols[starts[row] : starts[row] + len(ids)], counts[row] = ids, len(ids)

        # Go longest first: each merge removes one symbol, moving the word into the next batch.
        max_length = min(lengths.max(initial=1), SHORT_WORD_BYTES)
        rows = np.empty(0, np.int64)
        active = np.empty((0, max_length), np.int64)
        for length in range(max_length, 1, -1):
            new_rows = np.flatnonzero(lengths == length)
            positions = np.arange(length)
            rows = np.concatenate([rows, new_rows])
            batch = np.concatenate(
                [active, symbols[starts[new_rows, None] + positions]]
            )
            has_merge, active = self._merge_once(batch)
            done_rows = rows[~has_merge]
            rows = rows[has_merge]
            symbols[starts[done_rows, None] + positions], counts[done_rows] = (
                batch[~has_merge],
                length,
            )
        symbols[starts[rows]], counts[rows] = active[:, 0], 1
        return symbols[concat_ranges(starts, counts)].astype("<i4"), lengths_to_offsets(
            counts
        )
