"""Token ids of whole texts, through a tokenizer file of the ``tokenizers`` library.

Texts repeat the same words over and over, so a task encodes each distinct word
once and joins the ids. That gives the library's own ids as long as a text is cut
only where its tokenizer starts a new piece anyway; see :class:`WordEncoder`.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Distinct words that a task keeps the ids of; beyond it, it starts anew.
CACHE_WORDS = 500_000
BLOCK_CHARS = 1 << 20
_CUT = re.compile(r"(?= \S)")
# One word of letters that have a single form, and marks after it that cannot begin a contraction.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_chars() -> dict[int, int]:
    """The character that byte-level tokenizers write for each byte: itself if visible, else 256 and up."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


_BYTE_CHARS = _byte_chars()
_SPACE = chr(_BYTE_CHARS[32])


class WordEncoder:
    """Encodes texts word by word, exactly as the tokenizer encodes them whole.

    A text may be cut before a space that a visible character follows: byte-level
    tokenizers attach such a space to the next word, and those that drop white
    space end a word there. All other white space stays with the word before it.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.lowers = self._library(["A"]) == self._library(["a"])
        self.drops_space = self._library([" a"]) == self._library(["a"])
        samples = ["a", " a", "Word", " word,", " Ünïted.)", "strengthen", " straße!", " À", "Wörd.\nWord"]
        self.takes_plain = True
        self.takes_plain = list(map(self._new, samples)) == self._library(samples)
        self.words.clear()

    def _library(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(pieces, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _plain(self, piece: re.Match) -> bytes:
        """The ids of a plain word, from the tokenizer's model alone, which is several times faster.

        Byte-level models take a word as one character for each of its bytes.
        Whether a tokenizer is of that kind is tried on samples first.
        """
        key, marks = piece.groups()
        if self.lowers:
            key = key.lower()
        if self.drops_space:
            key = key.lstrip(" ")
        ids = self.words.get(key)
        if ids is None:
            chars = key if key.isascii() else key.encode().decode("latin-1").translate(_BYTE_CHARS)
            tokens = self.model.tokenize(chars.replace(" ", _SPACE))
            ids = self.words[key] = array("I", [t.id for t in tokens]).tobytes()
        if marks:
            ids += self.words.get(marks) or self._other(marks)
        return ids

    def _other(self, piece: str) -> bytes:
        if piece not in self.words:
            self.words[piece] = self._library([piece])[0]
        return self.words[piece]

    def _new(self, piece: str) -> bytes:
        """The ids of a piece seen for the first time; a line feed between visible characters stands alone."""
        if self.takes_plain:
            plain = _PLAIN.fullmatch(piece)
            if plain:
                return self._plain(plain)
            lines = [_PLAIN.fullmatch(line) for line in piece.split("\n")]
            if all(lines):
                return self._other("\n").join(map(self._plain, lines))
        return self._library([piece])[0]

    def blocks(self, text: str) -> Iterator[np.ndarray]:
        """The text's ids as unsigned 32-bit integers, in blocks of bounded size."""
        start = 0
        while start < len(text):
            cut = _CUT.search(text, start + BLOCK_CHARS) if len(text) > start + BLOCK_CHARS else None
            end = cut.start() if cut else len(text)
            yield np.frombuffer(self._encode(text[start:end]), dtype="<u4")
            start = end

    def _encode(self, text: str) -> bytes:
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        first, *rest = text.split(" ")
        found = self._known(rest)
        if found is None:  # some spaces have no visible character after them
            first, *rest = _CUT.split(text)
            found = self._known([piece[1:] for piece in rest], cut=True)
        return self._new(first) + b"".join(found)

    def _known(self, pieces: list[str], cut: bool = False) -> list[bytes] | None:
        """The ids of ``pieces``, each after a space; None if one begins with white space or is empty.

        With ``cut``, all are known to begin with a visible character.
        """
        found = list(map(self.known.get, pieces))
        for i, ids in enumerate(found):
            if ids is None:
                piece = pieces[i]
                if not cut and (not piece or piece[0].isspace()):
                    return None
                if piece not in self.known:
                    self.known[piece] = self._new(" " + piece)
                found[i] = self.known[piece]
        return found

    def encode(self, text: str | None, end_id: int | None = None) -> np.ndarray:
        """All ids of a text (none for null), then ``end_id`` if there is one."""
        ids = list(self.blocks(text or ""))
        if end_id is not None:
            ids.append(np.array([end_id], dtype="<u4"))
        return np.concatenate(ids) if ids else np.zeros(0, dtype="<u4")


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker and tokenizer, so that tasks share what they learned."""
    return WordEncoder(tokenizer_json)


def tokenizer_text(spark: SparkSession, path: str) -> str:
    """A tokenizer's JSON, read through Spark so that the file may lie in any store it reads."""
    if "://" not in path:
        path = f"file://{path}"
    return spark.read.text(path, wholetext=True).first()[0]
