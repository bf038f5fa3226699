"""Token ids by the tokenizers library, one call per distinct word.

Merges never cross the words a tokenizer splits a text into, and natural text
repeats its words, so a task has each word encoded once and remembers the ids.
Texts that could be split differently here go to the library whole.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import regex
from tokenizers import Tokenizer

from motorlens.llm.shipped_files import shipped_path
from motorlens.llm.word_automaton import Lexicon

# The split pattern of byte-level vocabularies.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Elsewhere, Unicode versions differ on what is a letter; texts with such
# characters are split by the tokenizer's own code.
SETTLED = re.compile("[\x00-՗ഀ-₀₠-Ꟁ가-힣]*")

# Texts without a match hold spaces only in front of other characters.
LOOSE_SPACE = re.compile(" (?!\\S)|\0")

# Distinct parts a task remembers before it starts afresh.
REMEMBERED_PARTS = 600_000
MAX_REMEMBERED_CHARS = 64

# The split pattern of lower-case vocabularies with word ends.
UNSPACED_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: visible
    Latin-1 characters for themselves, the others from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + place): b for place, b in enumerate(others)}


def split_pattern(pre_tokenizer: dict | None, lower: bool) -> regex.Pattern | None:
    """The pattern whose matches are the words of a tokenizer, if it is one of
    the two kinds handled here."""
    steps = (pre_tokenizer or {}).get("pretokenizers", [pre_tokenizer])
    first, others = steps[0] or {}, steps[1:]
    if any(step["type"] != "ByteLevel" or step["use_regex"] or step["add_prefix_space"] for step in others):
        return None
    if first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"] and not lower:
        return WORD
    if lower and first.get("type") == "Split" and first["pattern"] == {"Regex": UNSPACED_WORD}:
        return regex.compile(UNSPACED_WORD)
    return None


# A normalizer that Python's own string methods reproduce, given that no word
# of its tokenizer holds white space. Texts with characters that Python lowers
# or splits at differently are left to the library.
LOWER_CASE = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
NOT_LOWERED_ALIKE = re.compile("[\x1c-\x1f\u03a3\u1c89]")


class WordwiseTokenizer:
    """Encodes texts exactly as the tokenizer file's own tokenizer does,
    without special tokens at the ends, truncation or padding."""

    def __init__(self, path: str, lexicon: Lexicon | None = None, remembered: int = REMEMBERED_PARTS):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.lexicon = lexicon
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.model = self.whole.model
        self.lower = spec["normalizer"] == LOWER_CASE
        self.pattern = split_pattern(spec["pre_tokenizer"], self.lower) if self.lower or spec["normalizer"] is None else None
        self.characters = {byte: char for char, byte in byte_characters().items()}
        added = [re.escape(token["content"]) for token in spec["added_tokens"]]
        self.added = re.compile("|".join(added)) if added else None
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def is_plain(self, text: str) -> bool:
        """Whether a text can be split here just as the library splits it."""
        return (
            self.pattern is not None
            and SETTLED.fullmatch(text) is not None
            and not (self.added and self.added.search(text))
            and not (self.lower and NOT_LOWERED_ALIKE.search(text))
        )

    def parts(self, text: str) -> list[str]:
        """Parts of a text that can be encoded one by one: cut at white space,
        or before spaces where words include the space in front of them."""
        if self.lower:
            return unicodedata.normalize("NFC", text).lower().split()
        return self.pattern.findall(text) if LOOSE_SPACE.search(text) else text.replace(" ", "\0 ").split("\0")

    def words(self, part: str) -> list[str]:
        """Words of a part. Most parts are letters, perhaps with marks behind
        them, and need no pattern."""
        letters = part.rstrip(punctuation)
        if letters.removeprefix(" ").isalpha():
            return [letters, part[len(letters) :]] if len(letters) < len(part) else [part]
        return self.pattern.findall(part)

    def _ids_of_word(self, word: str) -> bytes:
        ids = self.lexicon.get(word.encode()) if self.lexicon else None
        if ids is None:
            as_characters = word.encode().decode("latin-1").translate(self.characters)
            ids = [token.id for token in self.model.tokenize(as_characters)]
        return self._remember(word, array("I", ids).tobytes())

    def _ids_of_part(self, part: str) -> bytes:
        words = self.words(part)
        if words == [part]:
            return self._ids_of_word(part)
        known = self.known.get
        return self._remember(part, b"".join([known(word) or self._ids_of_word(word) for word in words]))

    def _remember(self, part: str, ids: bytes) -> bytes:
        if len(part) <= MAX_REMEMBERED_CHARS:
            if len(self.known) >= self.remembered:
                self.known.clear()
            self.known[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not self.is_plain(text):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        known = self.known.get
        return b"".join([known(part) or self._ids_of_part(part) for part in self.parts(text)])


@lru_cache(maxsize=2)
def shipped_tokenizer(name: str) -> WordwiseTokenizer:
    """The tokenizer of a shipped file, loaded once per process."""
    return WordwiseTokenizer(shipped_path(name))


def encode_all(name: str, texts: Iterator) -> Iterator[bytes]:
    """Ids of each value of an Arrow column; a null counts as empty."""
    tokenizer = shipped_tokenizer(name)
    for text in texts:
        yield tokenizer.encode(text.as_py() or "")
