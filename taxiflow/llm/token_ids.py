"""Token ids of whole texts from a tokenizer file.

No split pattern used here joins a character to white space after it, so a text can
be cut before every white space run and its parts encoded alone. A tokenizer that
drops white space can even encode its words alone. Running text repeats its words,
which makes a lookup of known ones several times faster than encoding every text.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import tiktoken
from tokenizers import Tokenizer

KNOWN_WORDS = 1_000_000
GROUP_CHARS = 1 << 20

#: The characters with the Unicode property White_Space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[^{_SPACE}]+")
_BREAK = re.compile(f"(?<=[^{_SPACE}])[{_SPACE}]")

#: Words of Latin letters alone, which lower-casing and composing leave a single word.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

#: The character by which byte-level models write each byte: itself if visible, else one from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_NAMES = {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)).difference(_VISIBLE)))}

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ENCODERS: dict[bytes, "WordEncoder"] = {}
_ENCODINGS: dict[bytes, tiktoken.Encoding] = {}


def text_chunks(text: str) -> Iterator[str]:
    """Cut a very long text at white space, so that its parts never lie in memory all at once."""
    start = 0
    while len(text) - start > GROUP_CHARS and (at := _BREAK.search(text, start + GROUP_CHARS)):
        yield text[start:at.start()]
        start = at.start()
    yield text[start:]


class WordEncoder:
    """Encodes texts as ``tokenizers`` would, for lower-casing models that drop white space; no special tokens."""

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition.decode())
        self._tokenizer.encode_special_tokens = True
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}

    def _word_ids(self, word: str) -> bytes:
        """Ids of a word of Latin letters, without the steps that would leave it as it is."""
        named = word.lower()
        if not named.isascii():
            named = named.encode().decode("latin-1").translate(_BYTE_NAMES)
        return array("I", [token.id for token in self._merge(named)]).tobytes()

    def _learn(self, group: list[list[str]]) -> None:
        """Encode the words not known yet; full stops and commas after a letter are always tokens of their own."""
        new = set().union(*group).difference(self._known)
        if len(self._known) + len(new) > KNOWN_WORDS:
            self._known.clear()
            new = set().union(*group)
        known, others = self._known, []
        for word in new:
            stem = word.rstrip(".,")
            if not _PLAIN.fullmatch(stem):
                others.append(word)
                continue
            ids = known.get(stem) or self._word_ids(stem)
            known[stem] = ids
            if stem != word:
                end = word[len(stem):]
                if end not in known:
                    known[end] = self._ids([end])[0]
                known[word] = ids + known[end]
        known.update(zip(others, self._ids(others)))

    def _ids(self, words: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encoded(self, group: list[str]) -> list[bytes]:
        words = [_WORDS.findall(text) for text in group]
        self._learn(words)
        return [b"".join(map(self._known.__getitem__, w)) for w in words]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as unsigned 32-bit integers."""
        group, size = [], 0
        for text in texts:
            if len(text) > GROUP_CHARS:
                yield from self._encoded(group)
                group, size = [], 0
                yield b"".join(chain.from_iterable(self._encoded([chunk]) for chunk in text_chunks(text)))
                continue
            group.append(text)
            size += len(text)
            if size > GROUP_CHARS:
                yield from self._encoded(group)
                group, size = [], 0
        yield from self._encoded(group)


def word_encoder(definition: bytes) -> WordEncoder:
    """The encoder of a tokenizer file's content, built once per Python worker."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = WordEncoder(definition)
    return _ENCODERS[definition]


def read_definition(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def vocabulary_ranks(definition: bytes) -> dict[bytes, int]:
    """The tokens of a rank file, in which each line has a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())}


def rank_encoding(definition: bytes) -> tiktoken.Encoding:
    """The ``tiktoken`` encoding of a rank file's content, built once per Python worker."""
    if definition not in _ENCODINGS:
        _ENCODINGS.clear()
        _ENCODINGS[definition] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                                   mergeable_ranks=vocabulary_ranks(definition))
    return _ENCODINGS[definition]
