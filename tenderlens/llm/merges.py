"""Vectorized BPE merging with dropout for a SentencePiece model.

A priority queue holds every pair of adjacent symbols that forms a vocabulary piece. The best candidate
(leftmost on ties) is popped and either dropped or merged; each merge adds up to two new candidates.
A merge cannot span two characters that are never adjacent in any piece, so the text splits into short
segments with independent queues, and each NumPy iteration advances all of them.
"""

import heapq
from array import array
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from tenderlens.llm.batches import mix64

# Sentinels for an out-of-vocabulary character and for a symbol merged into its left neighbour.
NO_PIECE, ABSORBED = 0, -1

_NO_MERGE = np.int64(1) << 62
_POSITION_MASK = (1 << 32) - 1
# Longer segments would add too many iterations to the vectorized loop, so they use a heap instead.
_LONGEST_IN_STEP = 96


class PairTable:
    """Hash table from symbol pairs to positive integers, with vectorized lookup. Missing pairs return 0."""

    def __init__(self, entries: Mapping[tuple[int, int], int]):
        self.bits = (32 * len(entries) + 1).bit_length()
        pairs = np.array(list(entries), np.int64).reshape(-1, 2)
        self.keys = np.append(-1, pairs[:, 0] << 32 | pairs[:, 1])
        self.values = np.array([0, *entries.values()], np.int64)
        self.slots = None

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.slots is None:
            self._fill()
        keys = left << 32 | right
        slots = self._home(keys)
        entries = self.slots[slots]
        collisions = np.flatnonzero((self.keys[entries] != keys) & (entries > 0))
        while len(collisions):
            slots[collisions] += 1
            entries[collisions] = probed = self.slots[slots[collisions]]
            collisions = collisions[
                (self.keys[probed] != keys[collisions]) & (probed > 0)
            ]
        return self.values[entries]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> (64 - self.bits)).view(
            np.int64
        )

    def _fill(self) -> None:
        """Build the slot array with linear probing. It is sparse, so it is built lazily to avoid serializing it."""
        slots = np.zeros((1 << self.bits) + len(self.keys), np.int32)
        pending = np.arange(1, len(self.keys))
        probe_slots = self._home(self.keys[1:])
        while len(pending):
            is_free = slots[probe_slots] == 0
            slots[probe_slots[is_free]] = pending[is_free]
            collided = slots[probe_slots] != pending
            pending = pending[collided]
            probe_slots = probe_slots[collided] + 1
        self.slots = slots


class Merger:
    """Applies BPE merges in order of vocabulary score. A symbol is its piece ID plus one."""

    def __init__(self, symbols: Mapping[str, int], scores: np.ndarray):
        splits = (
            (piece[:i], piece[i:]) for piece in symbols for i in range(1, len(piece))
        )
        self.merges = {
            (symbols[a], symbols[b]): symbols[a + b]
            for a, b in splits
            if a in symbols and b in symbols
        }
        self.merged = PairTable(self.merges)
        self.touching = PairTable(
            {
                (symbols[a], symbols[b]): 1
                for piece in symbols
                for a, b in pairwise(piece)
            }
        )
        self.priority = np.append(
            _NO_MERGE, np.unique(-scores, return_inverse=True)[1].astype(np.int64) << 32
        )

    def cuts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the segment start offsets, excluding 0, for an array of single-character symbols."""
        return np.flatnonzero(self.touching(symbols[:-1], symbols[1:]) == 0) + 1

    def merge(
        self, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ) -> np.ndarray:
        """Return the fully merged symbols at their original positions. ``keys`` holds one hash key per character."""
        boundaries = np.concatenate([[0], self.cuts(symbols), [len(symbols)]])
        segments = np.column_stack([boundaries[:-1], boundaries[1:]])
        lengths = np.diff(boundaries)
        threshold = round(dropout * (1 << 53))
        merged = self._merge_in_step(
            symbols,
            keys,
            segments[(lengths > 1) & (lengths <= _LONGEST_IN_STEP)],
            threshold,
        )
        for start, end in segments[lengths > _LONGEST_IN_STEP]:
            merged[start:end] = self._merge_alone(
                symbols[start:end].tolist(), keys[start:end], threshold
            )
        return merged

    def _merge_in_step(
        self,
        symbols: np.ndarray,
        keys: np.ndarray,
        segments: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Merge all segments in lockstep, best candidate first. Each queue entry packs a priority and a position."""
        # The sentinel pads both ends: it follows the last symbol and, as index -1, precedes the first.
        symbols = np.append(symbols, NO_PIECE)
        positions = np.arange(len(symbols))
        next_pos, prev_pos = positions + 1, positions - 1
        candidates = np.append(self.merged(symbols[:-1], symbols[1:]), NO_PIECE)
        queue = self.priority[candidates] | positions
        while len(segments):
            best = np.minimum.reduceat(queue, segments.ravel())[::2]
            active = np.flatnonzero(best < _NO_MERGE)
            segments = segments.take(active, axis=0)
            left = best[active] & _POSITION_MASK
            queue[left] = _NO_MERGE
            left = left[
                mix64((keys[left] + (candidates[left] << 32)).view(np.uint64)) >> 11
                >= threshold
            ]

            right = next_pos[left]
            symbols[left], symbols[right], queue[right] = (
                candidates[left],
                ABSORBED,
                _NO_MERGE,
            )
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            changed = np.concatenate([prev_pos[left], left])
            candidates[changed] = new_candidates = self.merged(
                symbols[changed], symbols[np.concatenate([left, successor])]
            )
            queue[changed] = self.priority[new_candidates] | (changed & _POSITION_MASK)
        return symbols[:-1]

    def _merge_alone(
        self, symbols: list[int], keys: np.ndarray, threshold: int
    ) -> list[int]:
        """Merge a single segment, using a heap as the priority queue."""
        symbols.append(NO_PIECE)
        next_pos = array("i", range(1, len(symbols) + 1))
        prev_pos = array("i", range(-1, len(symbols)))
        queue = []

        def push_candidate(left: int, right: int) -> None:
            if piece := self.merges.get((symbols[left], symbols[right])):
                heapq.heappush(queue, (self.priority.item(piece) | left) << 32 | piece)

        for position in range(len(symbols) - 2):
            push_candidate(position, position + 1)
        while queue:
            best = heapq.heappop(queue)
            left, piece = best >> 32 & _POSITION_MASK, best & _POSITION_MASK
            right = next_pos[left]
            is_stale = self.merges.get((symbols[left], symbols[right])) != piece
            if (
                is_stale
                or mix64((keys.item(left) + (piece << 32)) % (1 << 64)) >> 11
                < threshold
            ):
                continue
            symbols[left], symbols[right] = piece, ABSORBED
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            push_candidate(prev_pos[left], left)
            push_candidate(left, successor)
        return symbols[:-1]
