"""Word-piece vocabularies in the JSON format of the ``tokenizers`` library.

Covers byte-level vocabularies whose pieces mark the end of a word with a suffix: text is
put in composed form and lower case, split into words, and each word's bytes are spelled
with one printable character per byte.
"""
from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass, field

import regex


def byte_letters() -> list[str]:
    """The character that stands for each byte: itself where printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


@dataclass
class PieceFile:
    """A vocabulary, its merges in order, and how text is split into words."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    end: str
    word_pattern: str
    special: dict[str, int]
    letters: list[str] = field(default_factory=byte_letters)

    def __post_init__(self) -> None:
        self._words = regex.compile(self.word_pattern)
        self._spelling = {b: c for b, c in enumerate(self.letters)}

    @classmethod
    def load(cls, path: str) -> PieceFile:
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model = parts["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        return cls(model["vocab"], merges, model["end_of_word_suffix"], split["pattern"]["Regex"], special)

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk of plain text, each spelled in byte letters."""
        # A chunk of letters alone is one word; the others need the pattern.
        found = [chunk] if chunk.isalpha() else self._words.findall(chunk)
        return [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self._spelling) for w in found]


class Memo(dict):
    """A bounded memo of a pure function of a text; it starts anew when it is full.

    Texts longer than ``longest`` hardly ever come again and are not kept, so ``most`` bounds its memory.
    """

    def __init__(self, function, most: int, longest: int = 64) -> None:
        super().__init__()
        self._function, self._most, self._longest = function, most, longest

    def __missing__(self, key):
        value = self._function(key)
        if len(key) > self._longest:
            return value
        if len(self) >= self._most:
            self.clear()
        self[key] = value
        return value


#: Separators that ``str.split`` cuts at although they are no white space to the word pattern.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def plain_chunks(text: str) -> list[str]:
    """``text`` composed and in lower case, cut at white space, which no word crosses."""
    # Letter by letter: a capital sigma becomes the same letter at the end of a word as elsewhere.
    plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    if _SEPARATORS.search(plain):
        return [c for c in regex.split(r"\p{White_Space}+", plain) if c]
    return plain.split()
