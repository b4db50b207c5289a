"""Tokenize a batch of texts into flat word arrays, splitting on ASCII whitespace only."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from firstlight.llm.batches import (
    lengths_to_offsets,
    strings_to_buffers,
    buffers_to_strings,
)

_SPACE, _TAB, _RETURN = b" \t\r"
# Odd hash multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_BASE = 0x9E3779B97F4A7C15


class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    Text ``t`` spans word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive), and ``rows`` maps
    each word to its text. ``spaced`` is a buffer of all words, each followed by one space and
    starting at ``offsets``. ``starts`` and ``ends`` are byte offsets within the source text.
    """

    def __init__(self, texts: pa.Array) -> None:
        empty, space = (pa.scalar(value, texts.type) for value in ("", " "))
        data, text_offsets = strings_to_buffers(
            pc.binary_join_element_wise(texts, empty, space)
        )
        in_word = (data != _SPACE) & ((data < _TAB) | (data > _RETURN))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]

        self.bounds = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self.offsets = lengths_to_offsets(ends - starts + 1)
        in_word[ends] = True
        self.spaced = data[in_word]
        self.spaced[self.offsets[1:] - 1] = _SPACE
        text_starts = np.repeat(text_offsets[:-1], self.counts)
        self.starts = starts - text_starts
        self.ends = ends - text_starts

    def __len__(self) -> int:
        return len(self.rows)

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = buffers_to_strings(self.spaced, self.offsets).dictionary_encode()
        return pc.ascii_rtrim_whitespace(encoded.dictionary), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, indices = self.dictionary()
        return string_hashes(vocabulary)[indices]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of each window of ``size`` words that fits within one text."""
        text_ends = np.repeat(self.bounds[1:], self.counts)
        return np.flatnonzero(np.arange(size, len(self) + size) <= text_ends)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Join the words of each range with single spaces. Ranges must be non-empty."""
        buffer = self.spaced.tobytes()
        spans = zip(
            self.offsets[starts].tolist(),
            (self.offsets[ends] - 1).tolist(),
            strict=True,
        )
        return [buffer[start:end] for start, end in spans]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranges of consecutive words selected by ``mask``, split at text boundaries."""
        continues = np.zeros(len(self) + 1, bool)
        continues[1:-1] = mask[1:] & mask[:-1]
        continues[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues[:-1]),
            np.flatnonzero(mask & ~continues[1:]) + 1,
        )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window by combining half-size window hashes."""
    if size == 1:
        return hashes
    half = size // 2
    count = max(len(hashes) - size + 1, 0)
    halves = window_hashes(hashes, half)
    result = (
        halves[:count] * np.uint64(pow(_BASE, half, 1 << 64))
        + halves[half : half + count]
    )
    return result * np.uint64(_BASE) + hashes[size - 1 :] if size % 2 else result
