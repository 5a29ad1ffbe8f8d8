"""Tokenize a batch of texts into flat word arrays and hash sliding windows of words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from partdemand.llm.batches import list_sizes, sizes_to_offsets, run_starts

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` contains `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    offsets: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
        trimmed = pc.ascii_trim_whitespace(texts)
        non_blank = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        return cls.of_lists(pc.ascii_split_whitespace(non_blank))

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> "Words":
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            sizes_to_offsets(list_sizes(word_lists)),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def totals(self, position_values: np.ndarray) -> np.ndarray:
        """Return the sum for each text, given one integer per word position."""
        return np.diff(sizes_to_offsets(position_values)[self.offsets])

    def vocabulary_totals(self, vocabulary_values: pa.Array | np.ndarray) -> np.ndarray:
        """Return the sum over each text's words, given one integer per vocabulary entry."""
        return self.totals(np.asarray(vocabulary_values)[self.ids])

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all `width`-word windows that fit within a single text."""
        ends = np.repeat(self.offsets[1:], self.counts)
        return np.flatnonzero(np.arange(len(self.ids)) + width <= ends)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of integers."""
    mixed = first.astype(np.uint64, copy=False) * _GOLDEN_RATIO
    mixed += np.asarray(second).astype(np.uint64, copy=False)
    for multiplier in _MULTIPLIERS:
        mixed *= multiplier
        mixed ^= mixed >> np.uint64(31)
    return mixed


def reduce_windows(values: np.ndarray, width: int, merge=combine) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the span.

    The two spans merged in a step may overlap.
    """
    span = 1
    while span < width:
        step = min(span, width - span)
        values = merge(values[:-step], values[step:])
        span += step
    return values


def group_equal_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the first occurrence and the occurrence count for each element."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    run_lengths = np.diff(starts, append=len(values))
    first_indices = np.empty_like(order)
    counts = np.empty_like(order)
    first_indices[order] = np.repeat(np.minimum.reduceat(order, starts), run_lengths)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return first_indices, counts
