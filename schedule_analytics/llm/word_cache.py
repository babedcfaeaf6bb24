"""A bounded store of results per word that keeps the frequent words."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class WordCache:
    """Results per word, made by ``make`` when a word is first looked up; in two generations.

    Where the newer one, ``words``, holds more than ``limit`` words, ``make_room`` turns it
    into the older one, whose words go unless they are used again.
    """

    def __init__(self, limit: int, make: Callable[[str], bytes]):
        self.limit = limit
        self.make = make
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def make_room(self) -> None:
        if len(self.words) > self.limit:
            self.older, self.words = self.words, {}

    def look_up(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            found = self.older.get(word)
            self.words[word] = found = self.make(word) if found is None else found
        return found

    def fill(self, texts: Iterable[Iterable[str]]) -> None:
        """Have all words of some texts in ``words``."""
        for word in set().union(*texts).difference(self.words):
            self.look_up(word)
