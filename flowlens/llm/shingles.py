"""Sets of hashed word shingles, computed for a whole batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PRIME = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))
#: Text bytes hashed in one go, which bounds memory: hashing takes about 35 times as much.
BLOCK_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased) of a batch, and where each text's words end.

    Words are runs of characters other than ASCII white space.  Null texts have none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.concatenate([[True], space[:-1]]) | border[:-1]
    after = np.concatenate([space[1:], [True]]) | border[1:]
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[lower] * _powers(_PRIME, len(data)))])
    words = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))
    return words, np.searchsorted(starts, offsets[1:])


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `width` words.

    A text with fewer words has one shingle, the whole; without words, none.
    """
    factors = mix(np.arange(101, 101 + width, dtype=np.uint64)) | np.uint64(1)
    for block in text_blocks(texts):
        words, ends = word_hashes(block)
        runs = sum((words[i : len(words) - width + 1 + i] * factors[i] for i in range(width)), np.uint64(0)) if len(words) >= width else words[:0]
        runs = mix(runs)
        start = 0
        for end in ends:
            if end - start >= width:
                yield np.unique(runs[start : end - width + 1])
            elif end > start:
                yield mix(np.array([(words[start:end] * factors[: end - start]).sum() + np.uint64(end - start)], np.uint64))
            else:
                yield words[:0]
            start = end


def text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """A batch in slices of about `BLOCK_BYTES` of text; a longer text is a slice of its own."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + BLOCK_BYTES, "right")))
        yield texts[start:end]
        start = end
