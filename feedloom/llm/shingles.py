"""Word shingling, MinHash sketches and exact Jaccard similarity."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise, takewhile

import numpy as np

from feedloom.llm.words import GOLDEN_GAMMA, mix64, random_numbers, split_words

HASH_COUNT = 256
SIGNATURE_LONGS = HASH_COUNT // 64
_SHINGLES_PER_MATMUL = 4096


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    A shingle is the 64-bit hash of ``shingle_words`` consecutive ASCII-lowercased words, or of all the words of a
    shorter text. LSH banding and signature filtering have a combined false negative rate of at most ``miss_chance``
    for pairs exactly at the threshold, and a far lower rate for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 10 <= self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie between 10 and 100 percent."
            )

    @property
    def band_rows(self) -> int:
        """Rows per LSH band: the most that stay within 90% of ``miss_chance``, to minimize false positives."""
        similarity = self.min_percent / 100
        miss_rates = {
            rows: (1 - similarity**rows) ** (HASH_COUNT // rows)
            for rows in range(1, 33)
        }
        return max(
            (
                rows
                for rows, rate in miss_rates.items()
                if rate <= 0.9 * self.miss_chance
            ),
            default=1,
        )

    @property
    def max_differing_bits(self) -> int:
        """Hamming distance cutoff for signatures, chosen to stay within the remaining 10% of ``miss_chance``."""
        p_flip = (1 - self.min_percent / 100) / 2
        pmf = (
            math.comb(HASH_COUNT, n) * p_flip**n * (1 - p_flip) ** (HASH_COUNT - n)
            for n in range(HASH_COUNT)
        )
        return len(
            list(
                takewhile(lambda cdf: 1 - cdf > 0.1 * self.miss_chance, accumulate(pmf))
            )
        )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words([text.lower() for text in texts])
        padding = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        shingles = padded[: len(padded) - padding]
        for shift in range(1, self.shingle_words):
            shingles = shingles * GOLDEN_GAMMA + padded[shift : shift + len(shingles)]
        shingles = mix64(shingles)

        sets = []
        for text_index, (first, end) in enumerate(pairwise(words.bounds.tolist())):
            start = first + text_index * padding
            size = max(end - first - padding, min(end - first, 1))
            hashes = np.sort(shingles[start : start + size])
            sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return sets

    def sketch(self, sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's LSH bucket keys (one per band) and its 1-bit MinHash signature."""
        minhashes = mix64(
            compute_minhashes(sets) + random_numbers(HASH_COUNT, stream=3)
        )
        rows = self.band_rows
        bands = minhashes[:, : HASH_COUNT - HASH_COUNT % rows].reshape(
            len(sets), -1, rows
        )
        return bands.sum(axis=2).view(np.int64), np.packbits(
            minhashes >> 63 == 1, axis=1
        ).view(np.int64)

    def is_alike(self, a: np.ndarray, b: np.ndarray) -> bool:
        return bool(
            self._suffices(
                len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)
            )
        )

    def alike_pairs(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a boolean matrix marking the (left, right) pairs that meet the similarity threshold."""
        return self._suffices(
            _intersection_sizes(left, right),
            np.add.outer(_set_sizes(left), _set_sizes(right)),
        )

    def _suffices(
        self, intersection_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * intersection_size >= self.min_percent * (
            total_size - intersection_size
        )


def compute_minhashes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute ``HASH_COUNT`` MinHash values per set with multiply-add hashes modulo 2^32; empty sets get zeros."""
    multipliers, addends = (
        random_numbers(HASH_COUNT, stream).astype(np.uint32) for stream in (1, 2)
    )
    sizes = _set_sizes(sets)
    non_empty = np.flatnonzero(sizes)
    keys = np.concatenate(sets).astype(np.uint32)
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    minhashes = np.zeros((len(sets), HASH_COUNT), np.uint64)
    hashed = np.empty_like(keys)
    for i in range(HASH_COUNT):
        np.multiply(keys, multipliers[i] | 1, out=hashed)
        hashed += addends[i]
        minhashes[non_empty, i] = np.minimum.reduceat(hashed, starts)
    return minhashes


def _set_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.array([len(members) for members in sets], np.int64)


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the shingles common to both sides."""
    sets = [*left, *right]
    shingles, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    set_indices = np.repeat(np.arange(len(sets)), _set_sizes(sets))
    on_side = np.zeros((2, len(shingles)), bool)
    on_side[(set_indices >= len(left)).astype(int), inverse] = True
    is_common = on_side.all(axis=0)
    set_indices = set_indices[is_common[inverse]]
    columns = (np.cumsum(is_common) - 1)[inverse[is_common[inverse]]]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    common_count = is_common.sum()
    for start in range(0, common_count, _SHINGLES_PER_MATMUL):
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_PER_MATMUL, common_count - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_MATMUL)
        incidence[set_indices[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps
