"""What the token operators share: cutting a text where no token can span."""

from __future__ import annotations

import re
from collections.abc import Callable

#: str.split() also splits at these; for tokenizers they are ordinary symbols.
_SEPARATORS = re.compile("[\x1c-\x1f]")

#: What a Python worker remembers before it starts afresh; about 250 MB.
REMEMBERED_CHARACTERS = 24_000_000


def pieces(text: str) -> list[str]:
    """The text cut at white space, which splits tokens in word-end
    vocabularies; a text with control separators stays whole."""
    return [text] if _SEPARATORS.search(text) else text.split()


class Remembered(dict):
    """What is known of each piece seen so far."""

    characters = 0

    def of(self, pieces: list[str], learn: Callable[[list[str]], dict]) -> list:
        """What is known of each piece, new ones learned in one call."""
        found = list(map(self.get, pieces))
        if None in found:
            new = [i for i, known in enumerate(found) if known is None]
            self.add(learn(list({pieces[i] for i in new})))
            for i in new:
                found[i] = self[pieces[i]]
            self.trim()
        return found

    def add(self, new: dict) -> None:
        self.update(new)
        self.characters += sum(map(len, new)) + 8 * len(new)

    def trim(self) -> None:
        if self.characters > REMEMBERED_CHARACTERS:
            self.clear()
            self.characters = 0
