"""Splitting a batch of texts into words and hashing them, inside a task and without a loop."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = 0x20

# Byte translations that lower-case A-Z and turn every separator into a space.
WHITESPACE_TRANSLATION = bytes(
    _SPACE if 0x09 <= b <= 0x0D else b for b in range(256)
).lower()
PUNCTUATION_TRANSLATION = bytes(
    b if b > 0x7F or chr(b).isalnum() else _SPACE for b in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

_LINEAR_PROBE_STEPS = 3


class TokenizedTexts(NamedTuple):
    """The words of several texts, in order. `owner` is the index of each word's text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    owner: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = self.prefix_hashes(8)
        long = np.flatnonzero(self.lengths > 8)
        pieces = (self.lengths[long] - 1) // 8
        word = np.repeat(long, pieces)
        skipped = 8 * (positions_within_groups(pieces) + 1)
        left = self.lengths[word] - skipped
        rest = mix64(
            self._bytes(self.starts[word] + skipped, left)
            + mix64(left.astype(np.uint64))
        )
        np.add.at(hashes, word, rest)
        return hashes

    def prefix_hashes(self, size: int) -> np.ndarray:
        """A hash of each word's first bytes, at most eight. A shorter word hashes as itself."""
        lengths = np.minimum(self.lengths, size)
        return mix64(
            self._bytes(self.starts, lengths) + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )

    def _bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            sliding_uint64_view(self.data)[starts]
            & _PREFIX_MASKS[np.minimum(lengths, 8)]
        )


class SortedHashIndex:
    """Finds many hashes among sorted ones, without a binary search for each.

    Hashes are evenly spread, so their first bits lead to within a few steps of their place.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.append(hashes, np.uint64(2**64 - 1))
        self._shift = 64 - len(self.hashes).bit_length()
        sizes = np.bincount(self._first_bits(self.hashes) + 1)
        self._starts = np.cumsum(sizes, out=sizes)

    def places(self, wanted: np.ndarray) -> np.ndarray:
        """The same as `hashes.searchsorted(wanted)`, which is left with the few that lie far."""
        place = self._starts[self._first_bits(wanted)]
        short = np.flatnonzero(self.hashes[place] < wanted)
        for _ in range(_LINEAR_PROBE_STEPS):
            place[short] += 1
            short = short[self.hashes[place[short]] < wanted[short]]
        place[short] = self.hashes.searchsorted(wanted[short])
        return place

    def _first_bits(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)


def split_words(
    texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION
) -> TokenizedTexts:
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    raw, offsets = concat_text_bytes(pc.binary_join_element_wise(empty, texts, space))
    data = raw.translate(translation) + b" " * 8
    inside = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[::2]
    counts = np.diff(np.searchsorted(starts, offsets))
    owner = np.repeat(np.arange(len(texts)), counts)
    return TokenizedTexts(data, starts, edges[1::2] - starts, owner, counts)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts end to end, and where each starts, followed by the total."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = 2**20, row_cost: int = 256
) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows into slices of about `size` bytes of `text`."""
    for batch in batches:
        costs = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + row_cost
        starts = np.flatnonzero(run_starts((np.cumsum(costs) - costs) // size))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """A view of the eight bytes from each position, as integers."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first * HASH_MULTIPLIERS[0] + second + HASH_MULTIPLIERS[1])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of several groups that lie end to end."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each element, or each row of a matrix, differs from the one before."""
    differs = values[1:] != values[:-1]
    return np.r_[True, differs.any(axis=1) if values.ndim > 1 else differs][
        : len(values)
    ]
