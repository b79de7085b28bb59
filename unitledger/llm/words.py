"""Words of texts as 64-bit hashes, the form in which texts are compared."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

#: Distinct words a worker remembers; emptied beyond it, so memory stays bounded.
CACHED_WORDS = 100_000
ODD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value
        return value


@lru_cache(maxsize=1)
def known_words() -> WordHashes:
    """One per worker process, which serves many tasks."""
    return WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each lower-case word between white space, in order; empty for NULL."""
    words = (text or "").lower().split()
    return np.fromiter(map(known_words().__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all their bits depend on all bits given."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    values = (values ^ (values >> np.uint64(29))) * ODD
    return values ^ (values >> np.uint64(32))


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words; of all words if there are fewer; none without words."""
    if not len(words):
        return words
    length = min(length, len(words))
    count = len(words) - length + 1
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = mix(total + words[i : i + count])
    return total
