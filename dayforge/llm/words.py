"""Words of whole texts and 64-bit hashes of word sequences, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space, which is also where bytes.split() cuts.
WORD = r"[^\x20\x09-\x0D]+"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split() if text else []


class WordHashes(dict):
    """Hash of each word, remembered between texts; starts again when it has grown too large."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (an invertible finaliser)."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words, from a running polynomial sum."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    powers = np.multiply.accumulate(np.full(len(hashes), _STEP))
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(hashes * powers)])
    back = np.multiply.accumulate(np.full(n, _STEP_INVERSE))
    return mixed((sums[length:] - sums[:n]) * back)
