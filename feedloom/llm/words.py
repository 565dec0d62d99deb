"""Tokenization on ASCII whitespace, and 64-bit word hashing."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def words_expr(text: str) -> str:
    """Build SQL that splits ``text`` into an array of words; null gives an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), r'{WORD_PATTERN}', 0)"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def random_numbers(count: int, stream: int = 0) -> np.ndarray:
    """Generate pseudorandom uint64 values that are reproducible across machines and NumPy versions."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(stream << 32))
        * GOLDEN_GAMMA
    )


def segmented_arange(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored in the byte buffer ``data`` with spaces as separators and padding.

    Word n is ``data[starts[n]:ends[n]]``. Text n starts at byte ``offsets[n]`` and contains the words from
    ``bounds[n]`` to ``bounds[n + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash each word in full, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        heads = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        offsets = 8 * segmented_arange(tail_counts) + 8
        tails = (
            uint64_view[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(hashes, word_indices, mix64(tails ^ mix64(offsets.view(np.uint64))))
        return hashes


def split_words(texts: Sequence[bytes]) -> TokenizedTexts:
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    spaces = is_space(data)
    edges = np.flatnonzero(spaces[1:] != spaces[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return TokenizedTexts(data, starts, ends, offsets, np.searchsorted(starts, offsets))
