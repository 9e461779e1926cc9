"""The gap-weighted subsequence kernel of Lodhi et al. (2002), vectorized over arrays of words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from market_lake.llm.batches import as_numpy, concat_ranges

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SubsequenceKernel:
    """A string kernel that measures word similarity by shared character subsequences.

    Each word is padded with a boundary character at both ends, and subsequences of the given
    ``lengths`` are extracted. A subsequence may skip up to ``max_gaps`` characters, and its weight
    is multiplied by ``decay`` for each one skipped. Weights are normalised so that a word without
    repeated subsequences has a self-similarity of 1.
    """

    lengths: tuple[int, ...] = (4, 5, 6)
    max_gaps: int = 1
    decay: float = 0.8

    def subsequences(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield (word indices, subsequence hashes, weight) for each gap pattern."""
        padded_lengths = as_numpy(pc.utf8_length(words)) + 2
        padded = "".join(f" {word} " for word in as_numpy(words))
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), padded_lengths)
        stack = [(code_points.astype(np.uint64), 1, 0)]
        while stack:
            hashes, length, gaps = stack.pop()
            if length in self.lengths:
                start_word_ids = word_ids[: len(hashes)]
                within_word = start_word_ids == word_ids[length + gaps - 1 :]
                yield start_word_ids[within_word], hashes[within_word], self.decay**gaps
            if length < max(self.lengths):
                for total_gaps in range(gaps, self.max_gaps + 1):
                    next_chars = code_points[length + total_gaps :]
                    extended_hashes = (
                        hashes[: len(next_chars)] * _HASH_MULTIPLIER + next_chars
                    )
                    stack.append((extended_hashes, length + 1, total_gaps))


class LandmarkIndex:
    """An inverted index from subsequences to a small set of landmark words, for bulk comparison."""

    def __init__(self, kernel: SubsequenceKernel, words: pa.Array):
        self.kernel, self.words = kernel, words
        patterns = list(kernel.subsequences(words))
        word_ids = np.concatenate([word_ids for word_ids, _, _ in patterns])
        hashes = np.concatenate([hashes for _, hashes, _ in patterns])
        weights = np.concatenate(
            [np.full(len(word_ids), weight) for word_ids, _, weight in patterns]
        )
        weights /= np.sqrt(np.bincount(word_ids, weights**2))[word_ids]
        order = hashes.argsort()
        self._owners = word_ids[order]
        self._weights = weights[order]
        unique_hashes, self._starts, self._counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self._known = pa.array(unique_hashes)

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        matrix = np.zeros((len(words), len(self.words)))
        squared_norms = np.zeros(len(words))
        for rows, term_ids, weight in self._shared(words, squared_norms):
            postings = concat_ranges(self._starts[term_ids], self._counts[term_ids])
            row_offsets = np.repeat(
                rows * np.int64(len(self.words)), self._counts[term_ids]
            )
            np.add.at(
                matrix.ravel(),
                row_offsets + self._owners[postings],
                weight * self._weights[postings],
            )
        return matrix / np.sqrt(squared_norms.clip(min=1))[:, None]

    def combined(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``similarities(words) @ coefficients`` without building the kernel matrix.

        The cost per word is independent of the number of landmarks.
        """
        term_weights = np.add.reduceat(
            self._weights * coefficients[self._owners], self._starts
        )
        sums = np.zeros(len(words))
        squared_norms = np.zeros(len(words))
        for rows, term_ids, weight in self._shared(words, squared_norms):
            sums += weight * np.bincount(rows, term_weights[term_ids], len(words))
        return sums / np.sqrt(squared_norms.clip(min=1))

    def _shared(self, words: pa.Array, squared_norms: np.ndarray) -> Iterator[tuple]:
        """Yield (word indices, term ids, weight) for the subsequences found in the index.

        Adds the squared weights of all subsequences, matched or not, to ``squared_norms`` in place.
        """
        for rows, hashes, weight in self.kernel.subsequences(words):
            squared_norms += weight**2 * np.bincount(rows, minlength=len(words))
            term_ids = pc.index_in(hashes, self._known)
            yield rows[as_numpy(term_ids.is_valid())], as_numpy(
                term_ids.drop_null()
            ), weight
