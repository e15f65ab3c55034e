"""Token ids of whole texts, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from string import punctuation

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 0
REMEMBERED = 500_000
"""Words whose ids an encoder keeps; more words cost memory in every Python worker, fewer cost time."""

SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
LONG_BREAKS = "\0", "\n\n", "\n ", " \n"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class TokenEncoder:
    """Encodes texts with a byte-level BPE vocabulary and remembers the ids of frequent words.

    The vocabulary's split pattern always starts a new piece at a single space between two
    visible characters, on both sides of a single line break, and at a mark after a letter. Text
    cut there has the same ids as the whole text, so each distinct word needs the library only
    once, and a word of letters only needs no splitting there. `remembered` bounds the words
    kept, `longest` their length.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED, longest: int = 40):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.remembered, self.longest = remembered, longest
        self.known: dict[str, bytes] = {"": b""}
        # The vocabulary writes each byte as one printable character: these bytes as themselves,
        # the others, in order, as the characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [byte for byte in range(256) if byte not in printable]
        self.symbols = {byte: 256 + i for i, byte in enumerate(others)}

    def encode(self, texts: list[str | None], at_once: int = 500) -> list[bytes]:
        """The ids of each text; a null text has none. Few texts at a time are held as words."""
        return [ids for i in range(0, len(texts), at_once) for ids in self._encode(texts[i: i + at_once])]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        cut = [(text or "").replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") for text in texts]
        new = set().union(*cut).difference(self.known)
        irregular = {word for word in new if word != "\n" and (word[-1].isspace() or word[:2].isspace() and len(word) > 1)}
        odd = [i for i, text in enumerate(texts) if text and (
            any(pair in text for pair in LONG_BREAKS) or irregular and not irregular.isdisjoint(cut[i]))]
        for i in odd:
            first, *rest = SINGLE_SPACE.split(texts[i])
            cut[i] = [first, *(" " + word for word in rest)]
        if odd:
            new = set().union(*cut).difference(self.known)
        passing = self._learn(new)
        ids = [b"".join(map(self.known.__getitem__, words)) for words in cut]
        for word in passing:
            del self.known[word]
        return ids

    def _learn(self, new: set[str]) -> list[str]:
        """Encode new words; return those that are to be forgotten after this batch."""
        before = len(self.known)
        marked = {}
        for word in new:
            stem = word.rstrip(punctuation)
            if len(stem) < len(word) and stem[-1:].isalpha():
                marked[word] = stem, word[len(stem):]
        stems = new.difference(marked).union(*marked.values()).difference(self.known)
        letters = [word for word in stems if (word[1:] if word[0] == " " else word).isalpha()]
        tokenize = self.tokenizer.model.tokenize
        for word in letters:
            symbols = word.encode().decode("latin-1").translate(self.symbols)
            self.known[word] = array("I", [token.id for token in tokenize(symbols)]).tobytes()
        other = list(stems.difference(letters))
        encoded = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.known.update(zip(other, map(self._packed, encoded)))
        for word, (stem, marks) in marked.items():
            self.known[word] = self.known[stem] + self.known[marks]
        learnt = [*stems, *marked]
        room = max(0, self.remembered - before)
        return learnt[room:] + [word for word in learnt[:room] if len(word) > self.longest]

    @staticmethod
    def _packed(encoding) -> bytes:
        return array("I", encoding.ids).tobytes()


@lru_cache(maxsize=1)
def encoder(path: str, remembered: int = REMEMBERED) -> TokenEncoder:
    """The encoder of this Python process, kept from one task to the next."""
    return TokenEncoder(path, remembered)
