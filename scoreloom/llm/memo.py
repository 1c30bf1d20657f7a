"""Memoization of per-word computations, since most words in a corpus occur repeatedly."""

from collections.abc import Callable

MAX_KEY_BYTES = 48


class WordCache(dict):
    """A bounded cache in which ``cache[word]`` returns ``compute(word)``.

    Long words are not cached. A full cache evicts the newest quarter of its entries, which preserves frequent words
    because they tend to be inserted early.
    """

    def __init__(
        self, compute: Callable[[bytes], object], capacity: int = 1 << 19
    ) -> None:
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, word: bytes) -> object:
        value = self._compute(word)
        if len(word) <= MAX_KEY_BYTES:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[word] = value
        return value
