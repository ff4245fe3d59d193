"""Word shingle sets, and the set size bounds implied by a Jaccard threshold."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from salesmart.llm.arrays import (
    lengths_to_offsets,
    list_sums,
    hash_multipliers,
    concat_ranges,
    splitmix64,
)
from salesmart.llm.text import BLANKS, TextBuffer


def _lower_ascii(character: str) -> str:
    if character in BLANKS:
        return " "
    return character.lower() if character.isascii() else character


class ShingleSets:
    """The distinct shingles of each text, as sorted 64-bit hashes.

    Texts are split into words on ``BLANKS``, and only ASCII letters are lowercased. A text shorter
    than the shingle width yields one shingle of all its words, and a text without words yields none.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        hashes, words = TextBuffer(texts).hashed_words(_lower_ascii)
        word_counts = np.diff(words.bounds)
        offsets = lengths_to_offsets(word_counts + width)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = hashes
        factors = enumerate(hash_multipliers(width))
        window_hashes = sum(
            padded[i : i + offsets[-1]] * factor for i, factor in factors
        )
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        shingles = splitmix64(
            window_hashes[concat_ranges(offsets[:-1], shingle_counts)]
        ).view(np.int64)

        bounds = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[bounds] = True
        unique_indices = np.flatnonzero(is_first_occurrence[:-1])
        self.shingles = shingles[unique_indices]
        self.bounds = unique_indices.searchsorted(bounds)
        self.sizes = np.diff(self.bounds)
        self.fingerprints = list_sums(self.shingles, self.bounds)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.shingles[self.bounds[text] : self.bounds[text + 1]]

    def leading(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return the concatenated prefixes of the sorted shingle sets, with the given lengths."""
        return self.shingles[concat_ranges(self.bounds[:-1], prefix_lengths)]


@dataclass(frozen=True)
class JaccardThreshold:
    """The shingle width in words and the minimum Jaccard similarity for two texts to match.

    All bounds use integer arithmetic, so a pair exactly at the threshold matches.
    """

    words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, sizes: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set for each given set size and overlap."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlaps * (numerator + denominator) // numerator - sizes
