"""Words, word codes and shingles of a text, for use inside Arrow tasks.

A word is a run of characters other than the six ASCII white-space characters.
``bytes.lower`` and ``bytes.split`` know ASCII only, so letters beyond A-Z keep
their case and other Unicode spaces stay inside words.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
#: The same words for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def words_of(text: str | None, lower: bool = True) -> list[bytes]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


class Memory(dict):
    """Results by word, as text repeats most of its words, in at most about ``limit`` bytes.

    When half of that is used, what was not asked for since the last time is forgotten.
    Words longer than ``longest`` are never kept.
    """

    #: Bytes that Python takes for an entry besides the characters of word and result.
    ENTRY = 200

    def __init__(self, limit: int = 96_000_000, longest: int = 200):
        super().__init__()
        self.half, self.longest, self.used, self.older = limit // 2, longest, 0, {}

    def keep(self, word, result) -> None:
        size = self.ENTRY + len(word) + (len(result) if isinstance(result, bytes) else 0)
        if len(word) <= self.longest and size <= self.half:
            if self.used + size > self.half:
                self.older, self.used = dict(self), 0
                self.clear()
            self[word] = result
            self.used += size

    def __missing__(self, word):
        result = self.older[word]
        self.keep(word, result)
        return result

    def joined(self, words: list, learn) -> bytes:
        """The results of all words in a row; ``learn`` gives those of new words as a dictionary."""
        try:
            return b"".join(map(self.__getitem__, words))
        except KeyError:
            absent = {w for w in words if w not in self}
            found = {w: self.older[w] for w in absent if w in self.older}
            found |= learn([w for w in absent if w not in found])
            self.update(found)
            results = b"".join(map(self.__getitem__, words))
            self.settle(found)
            return results

    def settle(self, found: dict) -> None:
        """Count the bytes of results just added, and take back what may not stay."""
        short = {w: result for w, result in found.items() if len(w) <= self.longest}
        size = self.ENTRY * len(short) + sum(map(len, short)) + sum(map(len, short.values()))
        if self.used + size <= self.half:
            self.used += size
            for word in found.keys() - short.keys():
                del self[word]
            return
        for word in found:
            del self[word]
        if size <= self.half:
            self.older, self.used = dict(self), size
            self.clear()
            self.update(short)


class WordCodes:
    """64-bit code of each word. Working one out takes less time than remembering it."""

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    codes = (codes ^ (codes >> np.uint64(31))) * _MIX
    return codes ^ (codes >> np.uint64(29))


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """One code per window of ``width`` words; a shorter sequence is one window."""
    if not len(codes):
        return codes
    n = max(1, len(codes) - width + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(min(width, len(codes))):
        out = mixed(out * _ODD + codes[i:i + n])
    return out


def shingles_of(codes: np.ndarray) -> np.ndarray:
    """Distinct shingle codes of a word sequence, sorted; none for no words."""
    return np.unique(window_codes(codes, SHINGLE_WORDS))
