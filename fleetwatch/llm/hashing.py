"""64-bit hashes of words and word shingles, vectorised per text."""

from hashlib import blake2b

import numpy as np

#: Distinct words a task keeps hashed before it starts afresh.
CACHED_WORDS = 100_000


class WordHashes(dict):
    """Hash of each word, computed on first sight; the memory is bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(text: bytes | None) -> list:
    """Words of UTF-8 text: runs without ASCII white space, A-Z lower-cased."""
    return text.lower().split() if text else []


def runs_of_words(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words, in order; fewer words make one run, no words none."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = mix(out + hashes[i:i + count])
    return out
