"""Words of many texts as arrays of numbers, and hashes of all runs of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word's hash is a polynomial over its bytes modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(42).integers(1, 1 << 63, 256).astype("u8")
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTES_AT_ONCE = 1 << 18


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, "u8")
    out[:1] = 1
    return np.multiply.accumulate(out)


POWERS = powers(BASE, BYTES_AT_ONCE)
INVERSES = powers(pow(BASE, -1, 1 << 64), BYTES_AT_ONCE)


@dataclass
class Words:
    """All words of some texts, one text after the other."""

    data: np.ndarray  # the bytes of the texts
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray  # words of each text

    def hashes(self) -> np.ndarray:
        starts, ends = self.starts, self.ends
        out = np.empty(len(starts), "u8")
        done = 0
        while done < len(starts):
            first = starts[done]
            last = max(done + 1, int(np.searchsorted(ends, first + BYTES_AT_ONCE, "right")))
            part = BYTE_CODES[self.data[first:ends[last - 1]]]
            fits = len(part) <= BYTES_AT_ONCE
            sums = np.zeros(len(part) + 1, "u8")
            np.cumsum(part * (POWERS[:len(part)] if fits else powers(BASE, len(part))), out=sums[1:])
            at = starts[done:last] - first
            out[done:last] = (sums[ends[done:last] - first] - sums[at]) * INVERSES[at]
            done = last
        out ^= out >> np.uint64(32)
        return out


def words(texts: pa.BinaryArray, codes: np.ndarray | None = None, is_space: np.ndarray = IS_SPACE) -> Words:
    """Find the words of texts: runs of bytes that are no ``is_space``, after replacing each byte by its code."""
    texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], "i4")[texts.offset:texts.offset + len(texts) + 1].astype("i8")
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[offsets[0]:offsets[-1]]
    data = data if codes is None else codes[data]
    offsets -= offsets[0]
    word = ~is_space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word & (edge[:-1] | ~np.concatenate(([False], word[:-1]))))
    ends = np.flatnonzero(word & (edge[1:] | ~np.concatenate((word[1:], [False])))) + 1
    return Words(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``size`` bytes of text together, to bound what a task holds at once."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype("i8")
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // size)) + 1
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def mixed(left: np.ndarray, right: np.ndarray, seed: int) -> np.ndarray:
    """The hash of two neighbouring runs of words from the hashes of each."""
    out = left * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out += right
    out *= np.uint64(0xC2B2AE3D27D4EB4F + 2 * seed)
    out ^= out >> np.uint64(29)
    return out


def run_hashes(words: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """The hash of each run of ``length`` neighbouring words, built from runs of half the length."""
    if length == 1 or len(words) < length:
        return words[:max(0, len(words) - length + 1)]
    half, n = run_hashes(words, length // 2, seed), len(words) - length + 1
    out = mixed(half[:n], half[length // 2:length // 2 + n], seed + length)
    return mixed(out, words[length - 1:], seed + length) if length % 2 else out


def least_offsets(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, how far from its start the smallest one is, the first one if tied."""
    bits = width.bit_length()
    mask = np.uint64((1 << bits) - 1)
    # The low bits hold the offset; it grows as runs are joined to longer ones.
    least, done = hashes & ~mask, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:] + np.uint64(step))
        done += step
    return (least & mask).astype("i8")
