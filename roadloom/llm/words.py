"""Tokenise batches of texts into flat arrays for vectorised word hashing and comparison."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from roadloom.llm.arrays import HASH_MULTIPLIER, concat_ranges, mix64

SPACE = ord(" ")


class CodePointBatch:
    """A batch of texts stored as one code point array, with a space before and after each text."""

    def __init__(self, texts: Sequence[str]):
        self.points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])

    def translated(self, func: Callable[[str], int]) -> np.ndarray:
        """Map every character through ``func``, calling it once per distinct character."""
        lookup = np.bincount(self.points).astype(np.uint32)
        distinct_points = np.flatnonzero(lookup)
        lookup[distinct_points] = [func(chr(point)) for point in distinct_points]
        return lookup.take(self.points)

    def folded(self, categories: str) -> np.ndarray:
        """Return lowercased code points, replacing characters outside the major Unicode ``categories`` with spaces."""
        return self.translated(
            lambda c: (
                ord(c.lower()[0]) if unicodedata.category(c)[0] in categories else SPACE
            )
        )


class Words:
    """A tokenised batch with consecutive word indices. Text ``i`` has the words in ``[bounds[i], bounds[i + 1])``."""

    def __init__(
        self,
        points: np.ndarray,
        text_starts: np.ndarray,
        in_word: np.ndarray,
        is_joinable: np.ndarray,
    ):
        same_word = is_joinable[:-1] & is_joinable[1:]
        self._points, self._in_word = points, in_word
        self.text_starts = text_starts
        self.starts = np.flatnonzero(in_word[1:] & ~same_word) + 1
        self.ends = np.flatnonzero(in_word[:-1] & ~same_word) + 1
        self.bounds = np.searchsorted(self.starts, text_starts)
        self.owners = np.repeat(np.arange(len(text_starts) - 1), np.diff(self.bounds))

    @classmethod
    def verbatim(cls, texts: Sequence[str]) -> "Words":
        """Split on ASCII whitespace without normalising."""
        batch = CodePointBatch(texts)
        points = batch.points
        in_word = (points != SPACE) & ((points < ord("\t")) | (points > ord("\r")))
        return cls(points, batch.text_starts, in_word, in_word)

    @classmethod
    def normalised(cls, texts: Sequence[str]) -> "Words":
        """Split into lowercased runs of letters, marks and digits. Each wide East Asian character is its own word."""
        batch = CodePointBatch(texts)
        points = batch.folded("LMN")
        in_word = points != SPACE
        is_wide = batch.translated(
            lambda character: unicodedata.east_asian_width(character) == "W"
        )
        return cls(points, batch.text_starts, in_word, in_word & (is_wide == 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its characters."""
        count = len(self._points)
        powers = np.cumprod(np.full(count, HASH_MULTIPLIER))
        prefix_sums = np.cumsum(self._points * powers)
        # Make the polynomial hash position-independent: shift each word to the end of the batch, then back to power 0.
        shifted = (prefix_sums[self.ends - 1] - prefix_sums[self.starts - 1]) * powers[
            count - self.starts
        ]
        return mix64(shifted * np.uint64(pow(int(HASH_MULTIPLIER), -count, 2**64)))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that lies within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - length + 1, 0)
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Return the phrases of ``lengths[i]`` words beginning at word ``starts[i]``, joined by single spaces."""
        mask = self._in_word.copy()
        mask[self.ends] = True
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts + 1)])
        points = self._points[mask]
        points[offsets[1:] - 1] = SPACE
        text = points.tobytes().decode("utf-32-le")
        return [
            text[start : end - 1]
            for start, end in zip(
                offsets[starts].tolist(), offsets[starts + lengths].tolist()
            )
        ]
