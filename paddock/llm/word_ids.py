"""Token ids of whole texts, with a bounded cache of what each word becomes.

Byte-pair tokenizers never join text across a space, except that a space may
belong to the word after it.  So a text's ids are those of its words in a row,
and the tokenizer only has to be asked about words that are new to a task.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array

from tokenizers import Tokenizer

#: Words whose ids one Python worker keeps; beyond it the cache starts anew.
CACHED_WORDS = 1 << 19

#: Runs of letters, and of ASCII marks that every tokenizer here keeps apart from them.  The apostrophe isn't one of
#: these, since "'s" and the like are cut off as a whole; nor are digits.
_RUNS = re.compile(r"[^\W\d_]+|[!-&(-/:-@\[-`{-~]+")

# Byte-level vocabularies spell printable bytes as themselves and number the others from 256.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELLED = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in `folder` (default: TOKENIZER_DIR), read where the job is planned."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Words(dict):
    """Little-endian 32-bit ids by word; None for a word that can't be looked up alone.

    Two words around a line end are put together from their own ids and seldom meet
    again, so they are not kept: they would soon crowd out the others."""

    def __init__(self, look_up):
        self.look_up = look_up

    def __missing__(self, word: str) -> bytes | None:
        found = self.look_up(word)
        if "\n" not in word:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found


class WordIds:
    """Encodes texts as the given tokenizer does without adding special tokens.

    Strings that spell a special token get its id, as the tokenizer does by itself, or are ordinary
    text with `special_as_text`."""

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = special_as_text
        self.special = [] if special_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.keeps_spaces = self._whole(" a") != self._whole("a")
        self.line_end = self._whole("\n")
        self.later = _Words(self._later)
        self.first = _Words(self._first) if self.keeps_spaces else self.later
        self.by_model = True
        self.by_model = all(self._letters(w) == self._whole(w) for w in ("word", "Word", "größere", "Été", "x"))

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        """One run of plain letters is one unit for the model, which is quicker to ask directly."""
        if not self.keeps_spaces:
            word = word.lower()
        # In plain letters only a space before them has another spelling.
        spelled = word.replace(" ", _SPELLED[32]) if word.isascii() else word.encode().decode("latin-1").translate(_SPELLED)
        return array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()

    def _first(self, word: str) -> bytes | None:
        if self.keeps_spaces and word[-1:].isspace():
            return None
        return self._runs(word, "") or self._whole(word)

    def _later(self, word: str) -> bytes | None:
        """Ids of a word after a space.

        How several white-space characters in a row are cut depends on all of
        them, so a word that is empty, or starts or ends with one, is refused
        where spaces matter."""
        if self.keeps_spaces and (not word or word[0].isspace() or word[-1].isspace()):
            return None
        space = " " if self.keeps_spaces else ""
        return self._runs(word, space) or self._whole(space + word)

    def _runs(self, word: str, space: str) -> bytes | None:
        """Ids of a word's runs in a row; None where the tokenizer must see the word as a whole."""
        if not self.by_model:
            return None
        if word.isalpha():
            return self._letters(space + word) if word.isascii() or max(word) < "İ" else None
        before, line_end, after = word.partition("\n")
        if line_end:
            if before and after and not before[-1].isspace() and not after[0].isspace():
                return (self.later if space else self.first)[before] + self.line_end + self.first[after]
            return None
        runs = _RUNS.findall(word)
        if len(runs) < 2 or sum(map(len, runs)) < len(word):
            return None
        return (self.later if space else self.first)[runs[0]] + b"".join(map(self.first.__getitem__, runs[1:]))

    def encode(self, text: str | None) -> bytes:
        """The ids of `text` as little-endian unsigned 32-bit integers; none for a null text."""
        if not text:
            return b""
        if any(map(text.__contains__, self.special)):
            return self._whole(text)
        first, *later = text.split(" ")
        try:
            return b"".join([self.first[first], *map(self.later.__getitem__, later)])
        except TypeError:
            return self._whole(text)


_encoders: dict[str, WordIds] = {}


def word_ids(tokenizer_json: str, special_as_text: bool = False) -> WordIds:
    """The encoder for a tokenizer file, kept with its cache while the Python worker lives."""
    digest = f"{hashlib.sha1(tokenizer_json.encode()).hexdigest()} {special_as_text}"
    if digest not in _encoders:
        _encoders.clear()
        _encoders[digest] = WordIds(tokenizer_json, special_as_text)
    return _encoders[digest]
