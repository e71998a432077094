"""Hashes of words and word runs for whole Arrow columns, in array operations.

A word is a run of bytes other than ASCII white space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taskpulse.llm.encoding import offsets_of

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
#: A fixed random number per byte value; white space counts nothing.
BYTES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * ~BLANK
FOLDED = BYTES.copy()
FOLDED[65:91] = FOLDED[97:123]
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    """1, STEP, STEP², ... modulo 2**64."""
    found = np.full(count, STEP, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and where each begins
    (with the end of the last). A null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    return data, at - at[0]


def word_hashes(data: np.ndarray, at: np.ndarray, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, in order, and where each text's words begin.
    ``fold`` makes A-Z equal to a-z."""
    word = ~BLANK[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    cuts = at[:-1][(at[:-1] < len(data))]
    first[cuts] = word[cuts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    span = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, span)
    values = (FOLDED if fold else BYTES)[data[starts[0]:]] * powers(int(span.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, at)


def run_hashes(words: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``width`` words within a text, and where each
    text's runs begin. A text of fewer words has one run of all its words."""
    size = np.diff(at)
    runs = np.where(size >= width, size - width + 1, np.minimum(size, 1))
    weight = powers(width)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    sums = sum(padded[k:k + len(words)] * weight[k] for k in range(width)) if len(words) else words
    short = np.flatnonzero((size > 0) & (size < width))
    for i in short:  # the sums of these reach into the next text
        sums[at[i]] = (words[at[i]:at[i + 1]] * weight[:size[i]]).sum(dtype=np.uint64) + np.uint64(size[i])
    first = offsets_of(runs)
    where = np.arange(first[-1]) + np.repeat(at[:-1] - first[:-1], runs)
    return mix(sums[where]), first
