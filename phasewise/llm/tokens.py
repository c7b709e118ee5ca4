"""Token ids of texts, with the pieces between white space encoded once."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np

#: Pieces that one Python worker remembers; about 200 bytes each.
REMEMBERED = 500_000

#: What lower() treats by context, or what could become a special token by it.
_OWN_CASE = ("\u03a3", "\u0130", "<|")

#: A comma or full stop after another symbol, with which it may form one token.
#: Separators such as \x1c are white space to Python, but symbols to tokenizers.
_SYMBOLS_BEFORE_STOP = re.compile(r"[.,](?<=[^\w\s][.,]|[_\x1c-\x1f][.,]) ")

#: A word and symbols after it, which are never one token.
_WORD_AND_SYMBOLS = re.compile(r"([^\W\d_]+)([#*$%&!?;:.,]+)")

_encoders: dict[str, "TextEncoder"] = {}


def encoder(tokenizer: str) -> "TextEncoder":
    """The encoder of a tokenizer file, kept for all tasks of this worker."""
    if tokenizer not in _encoders:
        _encoders[tokenizer] = TextEncoder(tokenizer)
    return _encoders[tokenizer]


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Pieces(dict):
    """Ids by piece, as bytes; a new piece is encoded when first looked up."""

    def __init__(self, encode, tokenizer):
        self.encode, self.model = encode, tokenizer.model
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda w: [(w, None)]
        a, b, both, upper = encode(["word", ",", "word,", "WORD"])
        self.composes = a + b == both and a == upper
        # Where lower-case letters pass the normalizer unchanged, words of them
        # can skip it, and ASCII words the splitting too.
        probes = ["word", "a", "training", "qzxj"]
        self.direct = encode(probes) == [self._by_model(p) for p in probes]
        probes = ["für", "été", "año", "größe"]
        self.letters = encode(probes) == [self._by_parts(p) for p in probes]

    def _by_model(self, word: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def _by_parts(self, word: str) -> bytes:
        return b"".join(self._by_model(part) for part, _ in self.split(word))

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha() and piece.islower():
            if self.direct and piece.isascii():
                return self.setdefault(piece, self._by_model(piece))
            if self.letters and max(piece) < "\u0250":  # Latin letters, composed
                return self.setdefault(piece, self._by_parts(piece))
        if self.composes and (m := _WORD_AND_SYMBOLS.fullmatch(piece)) and piece.islower():
            return self.setdefault(piece, self[m[1]] + self[m[2]])
        return self.setdefault(piece, self.encode([piece])[0])


class TextEncoder:
    """Encodes whole texts like the tokenizer does, without special tokens.

    If the tokenizer drops white space, no token spans two of the pieces that
    spaces and line ends separate, so each distinct piece is encoded once. If
    it also ignores case and splits before commas and full stops, so does the
    cutting into pieces, which leaves fewer of them. Any other tokenizer gets
    the whole text.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer)
        a, b, both = self._encode(["one", "two", " one \n two"])
        self.by_piece = a + b == both
        self.pieces = _Pieces(self._encode, self.tokenizer)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not self.by_piece:
            return self._encode([text])[0]
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        return b"".join(self._known(text[a:b]) for a, b in _stretches(text))

    def _known(self, text: str) -> bytes:
        text = text.replace("\n", " ") + " "
        if self.pieces.composes and not any(c in text for c in _OWN_CASE):
            text = text.lower()
            if not _SYMBOLS_BEFORE_STOP.search(text):
                text = text.replace(", ", " , ").replace(". ", " . ")
        return b"".join(map(self.pieces.__getitem__, text.split(" ")))


def _stretches(text: str, size: int = 1 << 20):
    """Cuts a very long text at spaces, so that its pieces take little memory."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        if cut < 0:
            break
        yield start, cut
        start = cut
    yield start, len(text)
