"""Token ids of texts from byte-level BPE tokenizer files."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# Spark runs one task on each core; the tokenizer must not start threads of its own.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

WIDE_SPACE = re.compile(r"\s\s")
#: Characters encoded at once, and words remembered before starting afresh.
AT_ONCE, MOST_WORDS = 1 << 21, 1 << 18
#: Longest text for the quicker library, which can fail on very long runs of white space.
SHORT = 10_000
#: How byte-level BPE splits a text before it merges bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; all other bytes follow from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Ids of a byte-level vocabulary by the bytes that they stand for, special tokens left out."""
    known = byte_characters()
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return {bytes(map(known.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}


def quick_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The same ids several times faster, for texts without special tokens."""
    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=token_bytes(tokenizer),
                             special_tokens={})


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, word by word.

    Byte-level BPE never merges across a single white-space character that stands between two
    words, so their ids can be remembered.  Texts with wider white space or special tokens go to
    the tokenizer whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.bare: dict[str, bytes] = {}  # words at the start of a line
        self.spaced: dict[str, bytes] = {}  # words after a space
        self.quick = quick_encoding(self.tokenizer).encode_ordinary
        self.line_end = self.word("\n")

    def whole(self, text: str) -> bytes:
        found, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", found.ids).tobytes()

    def word(self, text: str) -> bytes:
        return array("I", self.quick(text)).tobytes() if len(text) < SHORT else self.whole(text)

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; a null text counts as empty."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= AT_ONCE:
                yield from self.some(held)
                held, size = [], 0
        yield from self.some(held)

    def some(self, texts: list[str]) -> Iterator[bytes]:
        split = [None if WIDE_SPACE.search(t) or any(s in t for s in self.special)
                 else [line.split(" ") for line in t.split("\n")] for t in texts]
        lines = [line for text in split if text for line in text]
        self.learn(self.bare, "", {line[0] for line in lines})
        self.learn(self.spaced, " ", {word for line in lines for word in line[1:]})
        for text, own in zip(texts, split):
            if own is None:
                yield self.whole(text)
                continue
            out = []
            for first, *rest in own:
                out += self.line_end, self.bare[first]
                out.extend(map(self.spaced.__getitem__, rest))
            yield b"".join(out[1:])

    def learn(self, known: dict[str, bytes], prefix: str, words: set[str]) -> None:
        if len(known) > MOST_WORDS:
            known.clear()
        for word in words.difference(known):
            known[word] = self.word(prefix + word)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each tokenizer file and Python worker, so that tasks share its words."""
    return Encoder(path)
