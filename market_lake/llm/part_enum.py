"""Word shingles and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Two sets with Jaccard similarity of at least t have a Hamming distance of at most (1 - t) / t times
the size of the smaller set. Set sizes are grouped into bands, and each pair is matched in the band
of its smaller set. Within a band, shingles are hash-partitioned into *parts*, numbering more than
half the maximum distance, and each part is subdivided into *cells*. By the pigeonhole principle,
some part contains at most one difference, so the two sets agree on all but one of its cells. A
signature is the hash of a part's contents with one cell left out.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from market_lake.llm.batches import hash_strings, mix64, concat_ranges, split_words


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the set sizes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words yields a single shingle, and a text with no words yields none.
    """
    vocabulary, codes, row_indices = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(row_indices, minlength=len(texts))
    # Zero-pad each text so that a short text still produces one full shingle.
    starts = np.cumsum(word_counts + shingle_words) - word_counts - shingle_words
    padded = np.zeros(len(codes) + shingle_words * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hash_strings(vocabulary)[codes]
    hashes = padded[:-shingle_words]
    for offset in range(1, shingle_words):
        hashes = mix64(hashes) + padded[offset : offset - shingle_words]

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    hashes = hashes[concat_ranges(starts, shingle_counts)]
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    for row_hashes in np.split(hashes, np.cumsum(shingle_counts)):
        row_hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (row_indices[1:] != row_indices[:-1])
    return hashes[is_first], np.bincount(row_indices[is_first], minlength=len(texts))


@dataclass(frozen=True)
class PartEnum:
    """PartEnum signature scheme for a given Jaccard threshold.

    Using ``spare`` times the minimum number of parts makes similar sets share many signatures
    rather than just one. This distinguishes them from sets that only share a common passage or an
    empty part.
    """

    threshold: Fraction
    cells: int = 3
    spare: float = 1.2

    def signatures(
        self, hashes: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return all signatures, with the set index and minimum overlap for each.

        The minimum overlap is the number of signatures in that band that a similar set must share.
        """
        upper_bounds = self._band_tops()
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        max_bands = upper_bounds.searchsorted(sizes)
        min_bands = upper_bounds.searchsorted(min_match_sizes)
        band_counts = (max_bands - min_bands + 1) * (sizes > 0)
        set_indices = np.repeat(np.arange(len(sizes)), band_counts)
        bands = concat_ranges(min_bands, band_counts)
        num_parts = np.ceil(
            (self._differences(upper_bounds[bands]) + 1) * self.spare / 2
        ).astype(np.int64)

        shingles = hashes[
            concat_ranges((np.cumsum(sizes) - sizes)[set_indices], sizes[set_indices])
        ]
        cell_indices = (shingles >> 33).view(np.int64) * np.repeat(
            num_parts * self.cells, sizes[set_indices]
        ) >> 31
        cell_indices += np.repeat(
            (np.cumsum(num_parts) - num_parts) * self.cells, sizes[set_indices]
        )
        cell_hashes = np.zeros((num_parts.sum(), self.cells), np.uint64)
        np.add.at(cell_hashes.ravel(), cell_indices, mix64(shingles))
        leave_one_out_hashes = (
            cell_hashes.sum(axis=1, keepdims=True) - cell_hashes
        ).ravel()
        slot_ids = concat_ranges((bands + 1) << 40, num_parts * self.cells).view(
            np.uint64
        )

        # The first difference in a part changes all but one of its signatures, and a second
        # difference can change the remaining one.
        max_distances = self._differences(
            np.minimum(sizes[set_indices], upper_bounds[bands])
        )
        max_mismatches = max_distances + (self.cells - 2) * np.minimum(
            max_distances, num_parts
        )
        num_signatures = num_parts * self.cells
        signatures = (leave_one_out_hashes + mix64(slot_ids)).view(np.int64)
        return (
            signatures,
            np.repeat(set_indices, num_signatures),
            np.repeat(num_signatures - max_mismatches, num_signatures),
        )

    def _differences(self, smaller_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return smaller_size * (denominator - numerator) // numerator

    def _band_tops(self) -> np.ndarray:
        upper_bounds = [1]
        growth_factor = max(Fraction(3, 2), 1 / self.threshold)
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(math.ceil(upper_bounds[-1] * growth_factor))
        return np.array(upper_bounds)
