"""Token ids of whole texts from a public tokenizer file, as the tokenizers library gives them.

Ids are little-endian unsigned 32-bit integers.  The names of special tokens within a text are ordinary text.
Encoding is the costly step of every token job, so each kind of file has its own fast way to the same ids.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array

# Splits a text into the units that a byte-level vocabulary is built from.
BYTE_LEVEL_UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The units of a word vocabulary.
WORD_UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
# Words in which lower case and character classes are the same in every Unicode version.
LATIN_WORD = re.compile("[!-~\xa1-\u012f\u0132-\u024f]+")
# Python counts these separators as white space; the tokenizers' patterns do not.
SEPARATORS = re.compile("[\x1c-\x1f]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """The tokenizer file's text.  Jobs send it along with their tasks, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def id_bytes(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a vocabulary: its own if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (byte for byte in range(256) if byte not in printable)
    return {byte: byte for byte in printable} | {byte: 256 + k for k, byte in enumerate(rest)}


class ByteLevelEncoder:
    """For byte-level vocabularies whose ids are in merge order: tiktoken gives the same ids several times faster."""

    def __init__(self, definition: str):
        import tiktoken

        bytes_of = {character: byte for byte, character in byte_characters().items()}
        vocabulary = json.loads(definition)["model"]["vocab"]
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_UNITS, special_tokens={}, mergeable_ranks={
            bytes(bytes_of[ord(c)] for c in token): token_id for token, token_id in vocabulary.items()})

    def encode(self, texts: list[str]) -> list[bytes]:
        return [id_bytes(self.encoding.encode_ordinary(text)) for text in texts]


class WordEncoder:
    """For vocabularies that drop white space: no id spans two words, so a task encodes each word once.

    It keeps up to ``remembered`` words, and the units that they consist of.
    """

    def __init__(self, definition: str, remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        import regex
        from tokenizers import Tokenizer

        self.units, self.characters = regex.compile(WORD_UNITS), byte_characters()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.known_units: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.remembered:
            self.known.clear()
            self.known_units.clear()
        cut = [[text] if SEPARATORS.search(text) else text.split() for text in texts]
        new = set().union(*cut).difference(self.known)
        latin = list(filter(LATIN_WORD.fullmatch, new))
        for word in latin:
            self.known[word] = self._latin(word.lower())
        other = list(new.difference(latin))
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = id_bytes(found.ids)
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def _latin(self, word: str) -> bytes:
        """Ids of a word that needs no normalising beyond lower case, straight from the library's merge model."""
        if word.isascii() and word.isalpha():  # one unit
            return self.known_units.get(word) or self._unit(word)
        return b"".join([self.known_units.get(unit) or self._unit(unit) for unit in self.units.findall(word)])

    def _unit(self, unit: str) -> bytes:
        characters = unit if unit.isascii() else unit.encode().decode("latin-1").translate(self.characters)
        ids = self.known_units[unit] = id_bytes([token.id for token in self.tokenizer.model.tokenize(characters)])
        return ids
