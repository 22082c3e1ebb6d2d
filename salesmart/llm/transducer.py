"""A word-to-token-ID lexicon stored as a minimal acyclic finite-state transducer (FST) in one file.

Each arc consumes a byte and emits, as early as possible, the token IDs common to all words that
pass through it. States that map the same suffixes to the same outputs are then merged, so words
share suffixes as well as prefixes (Mihov and Maurel, 2001).

The file has a header of four sizes followed by these little-endian arrays, read without copying:

    arc keys       state * 256 + byte, ascending
    arc targets, arc outputs
    final outputs  per state: the output emitted if a word ends there, or -1 if not final
    output offsets and output IDs: the deduplicated token ID lists; list 0 is empty
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from salesmart.llm.arrays import lengths_to_offsets, take_rows, unpack

TokenIds = tuple[int, ...]

_NOT_FINAL = -1


@dataclass
class _UnfinishedState:
    """A state on the path of the most recently added word. Its last arc may still change."""

    final: TokenIds | None = None
    arcs: list[tuple[int, TokenIds, int]] = field(default_factory=list)

    def prepend(self, ids: TokenIds) -> None:
        self.final = None if self.final is None else ids + self.final
        self.arcs = [(byte, ids + output, target) for byte, output, target in self.arcs]


def _build_minimal_states(
    entries: Mapping[bytes, TokenIds],
) -> list[tuple[TokenIds | None, tuple]]:
    """Insert words in sorted order, merging equivalent states as soon as they are complete."""
    registry: dict[tuple[TokenIds | None, tuple], int] = {}
    path, prev_word = [_UnfinishedState()], b""

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            state_id = registry.setdefault(
                (state.final, tuple(state.arcs)), len(registry)
            )
            path[-1].arcs[-1] = (*path[-1].arcs[-1][:2], state_id)

    for word, ids in sorted(entries.items()):
        prefix_len = len(commonprefix([prev_word, word]))
        freeze_suffix(prefix_len)
        for depth in range(prefix_len):
            byte, output, target = path[depth].arcs[-1]
            output_prefix_len = len(commonprefix([output, ids])) if output else 0
            if output_prefix_len < len(output):
                path[depth].arcs[-1] = byte, output[:output_prefix_len], target
                path[depth + 1].prepend(output[output_prefix_len:])
            ids = ids[output_prefix_len:]
        for byte in word[prefix_len:]:
            path[-1].arcs.append((byte, ids, _NOT_FINAL))
            path.append(_UnfinishedState())
            ids = ()
        path[-1].final, prev_word = ids, word
    freeze_suffix(0)
    return [*registry, (path[0].final, tuple(path[0].arcs))]


def compile_lexicon(entries: Mapping[bytes, TokenIds]) -> bytes:
    """Build and serialize a transducer that maps exactly these words to their token IDs."""
    states = _build_minimal_states(entries)
    output_index = {(): 0}
    keys, targets, outputs, finals = [], [], [], []
    for state_id, (final, arcs) in enumerate(states):
        finals.append(
            _NOT_FINAL
            if final is None
            else output_index.setdefault(final, len(output_index))
        )
        for byte, output, target in arcs:
            keys.append(state_id << 8 | byte)
            targets.append(target)
            outputs.append(output_index.setdefault(output, len(output_index)))
    offsets = lengths_to_offsets(list(map(len, output_index)))
    ids = [x for output in output_index for x in output]
    header_and_keys = np.array(
        [len(keys), len(states), len(offsets), len(ids), *keys], "<i8"
    )
    int32_sections = (
        np.array(section, "<i4") for section in (targets, outputs, finals, offsets, ids)
    )
    return b"".join(section.tobytes() for section in (header_and_keys, *int32_sections))


class Lexicon:
    """A compiled lexicon file, memory-mapped so that all processes on a host share one copy."""

    def __init__(self, path: str) -> None:
        buffer = np.asarray(np.memmap(path, np.uint8, "r"))
        n_arcs, n_states, n_offsets, _ = buffer[:32].view("<i8")
        self._keys = buffer[32 : 32 + 8 * n_arcs].view("<i8")
        split_points = np.cumsum([n_arcs, n_arcs, n_states, n_offsets])
        sections = np.split(buffer[32 + 8 * n_arcs :].view("<i4"), split_points)
        self._targets, self._outputs, self._finals, self._offsets, self._ids = sections

    @property
    def n_states(self) -> int:
        return len(self._finals)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up all words in a vectorized traversal.

        Returns a mask of the words found, plus the flat token IDs and offsets for those words.
        """
        data, offsets = unpack(words)
        lengths = np.diff(offsets)
        slot_offsets = offsets + np.arange(len(offsets))
        emitted = np.zeros(slot_offsets[-1], np.int64)
        is_found = np.zeros(len(words), bool)
        active, depth = np.arange(len(words)), 0
        states = np.full(len(words), self.n_states - 1)
        while len(active):
            is_at_end = lengths[active] == depth
            finished = active[is_at_end]
            finals = self._finals[states[is_at_end]]
            is_found[finished], emitted[slot_offsets[finished] + depth] = (
                finals != _NOT_FINAL,
                finals,
            )
            active = active[~is_at_end]
            search_keys = (
                states[~is_at_end].astype(np.int64) << 8 | data[offsets[active] + depth]
            )
            arcs = np.searchsorted(self._keys, search_keys)
            has_arc = arcs < len(self._keys)
            has_arc[has_arc] = self._keys[arcs[has_arc]] == search_keys[has_arc]
            active, arcs = active[has_arc], arcs[has_arc]
            emitted[slot_offsets[active] + depth], states = (
                self._outputs[arcs],
                self._targets[arcs],
            )
            depth += 1
        output_indices, word_offsets = take_rows(
            emitted, slot_offsets, np.flatnonzero(is_found)
        )
        ids, id_offsets = take_rows(self._ids, self._offsets, output_indices)
        return is_found, ids, id_offsets[word_offsets]
