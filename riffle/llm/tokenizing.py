"""Encoding many texts with a tokenizer file, a word at a time.

Tokenizer libraries spend most of their time on words they have just seen. Where a text's
tokens are those of its words one after another, each word is encoded once and remembered.
Tokenizer files travel to the executors as bytes, so only the caller must be able to read
them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np

# Words remembered before a table starts anew, and the longest word kept. Together they bound a
# table to about 100 MB.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 48
_CLOSED = ".,"
_HELD: dict[tuple, object] = {}


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer file in ``folder``, by default the one that the environment
    variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Remembered(dict):
    """A dictionary that computes missing values and starts anew when it is full. Values of
    long keys are computed each time, so its size has a bound in bytes."""

    def __init__(self, compute: Callable[[str], object], most: int = REMEMBERED_WORDS):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key: str):
        value = self.compute(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


def held_by_worker(key: tuple, build: Callable[[], object]):
    """What ``build`` makes, kept by this Python worker from task to task until it needs
    another ``key``: a worker holds the words of one model or tokenizer at a time."""
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = build()
    return _HELD[key]


def forget_words() -> None:
    """Free what this worker holds, before work that needs the memory itself."""
    _HELD.clear()


def id_encoder(tokenizer_json: bytes, spaces_separate: bool) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian unsigned 32-bit integers.

    ``spaces_separate`` says that the tokenizer drops white space and never looks across it,
    as those do that lower-case and mark word ends. Texts are then encoded by their words.
    A worker process keeps its encoder, and so its words, from task to task.
    """
    return held_by_worker(("ids", hash(tokenizer_json), spaces_separate), lambda: _id_encoder(tokenizer_json, spaces_separate))


def _id_encoder(tokenizer_json: bytes, spaces_separate: bool) -> Callable[[str], bytes]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode_word(word: str) -> bytes:
        # A plain letter or digit and a full stop or comma after it are always apart; other
        # letters can end in a combining mark, which joins them. Plain letters have the ids
        # of their lower case unless they spell a special token.
        if len(word) > 1 and word[-1] in _CLOSED and word[-2].isascii() and word[-2].isalnum():
            return words[word[:-1]] + words[word[-1]]
        lower = word.lower()
        if lower != word and word.isascii() and "<" not in word:
            return words[lower]
        return encode(word)

    words = Remembered(encode_word)
    words[""] = b""

    def encode_words(text: str) -> bytes:
        plain = text.replace("\n", " ").replace("\t", " ").replace("\r", " ")
        return b"".join([words[word] for word in plain.split(" ")])

    return encode_words if spaces_separate else encode
