"""Encoding texts to SentencePiece ids and back, from the last token of every prefix.

Merging pairs of neighbours by rank gives each prefix of a word exactly one encoding, and the
encoding of a prefix that ends between two tokens is the start of the whole word's. So a word
needs only a table with the last token of each of its prefixes. One run of an automaton over the
word finds all pieces that end at each place; the piece that fits there is the one that merging
leaves apart from the last token before it, which the two alone decide. The ids are then
read off from the end of the word backwards. That takes time in proportion to the word's length,
however long it is, and equals the library's own result.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm.tokenizing import REMEMBERED_LENGTH, Remembered, held_by_worker, tokenizer_file
from riffle.sources.tables import read_table

SPACE = "▁"  # how the pieces write a space
NEVER = float("-inf")  # the rank of a pair that is no piece
# Words, and pairs of tokens, remembered before their tables start anew; about 110 and 50 MB.
KNOWN_PARTS, KNOWN_PAIRS = 500_000, 500_000
_PART = re.compile(f"{SPACE}+[^{SPACE}]*")
# Characters of text encoded or decoded before their rows are handed on.
SLICE_CHARACTERS = 1 << 20


class PieceEncoder:
    """Encodes texts by the pieces of a SentencePiece model that merges pairs (BPE), falls back
    to bytes, and changes nothing of a text but its spaces."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        normal = [
            i for i in range(len(library))
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))
        ]
        self.ids = {library.id_to_piece(i): i for i in normal}
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.score = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = library.eos_id()
        # Letters that stand side by side in some piece; between all others tokens always end.
        self.neighbours = {piece[i: i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        if any(pair[0] != SPACE and pair[1] == SPACE for pair in self.neighbours):
            raise ValueError("a piece of this model reaches from a word into the space after it")
        if not self.ids.keys() >= {letter for pair in self.neighbours for letter in pair}:
            raise ValueError("a letter of a piece of this model is no piece itself")
        self.found = ahocorasick.Automaton()
        for piece in self.ids:  # with each piece go all pieces that end it
            ends = [piece[i:] for i in range(len(piece)) if piece[i:] in self.ids]
            self.found.add_word(piece, [(len(end), self.ids[end]) for end in ends])
        self.found.make_automaton()
        self.merges = Remembered(self._merges)
        self.apart: dict[int, bool] = {}  # by a number for two tokens, or for a first one
        self.parts = Remembered(self._encode_part, KNOWN_PARTS)

    def _merges(self, token: str) -> tuple[list[float], list[str], list[str]] | None:
        """How merging neighbours, the best-ranked pair first, builds ``token`` from its letters:
        the rank of each merge, and the pieces at the left and the right edge before each merge
        and at the end. None if merging does not end with ``token``."""
        parts, ranks, left, right = list(token), [], [token[0]], [token[-1]]
        while len(parts) > 1:
            pairs = [(self.score.get(a + b, NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            best, place = max(pairs)
            if best == NEVER:
                return None
            parts[-place: 2 - place] = ["".join(parts[-place: 2 - place])]
            ranks.append(best)
            left.append(parts[0])
            right.append(parts[-1])
        return [*ranks, NEVER], left, right

    def _stay_apart(self, first: str, second: str) -> bool:
        """Whether merging leaves two neighbouring tokens apart: no merge across their border
        ever comes before those inside them. With an empty ``first``, whether ``second`` is a
        token that merging ends with."""
        after = self.merges[second]
        if not first or after is None:
            return after is not None
        (ranks, _, ends), (next_ranks, starts, _) = self.merges[first], after
        i = j = 0
        while True:
            across = self.score.get(ends[i] + starts[j], NEVER)
            mine, other = ranks[i], next_ranks[j]
            if across > mine and across >= other:  # of equal ranks, the leftmost pair merges first
                return False
            if mine == other == NEVER:
                return True
            if mine >= other:
                i += 1
            else:
                j += 1

    def last_tokens(self, word: str) -> tuple[list[int], int, bytes]:
        """The last tokens of prefixes of ``word``, by the prefix's length: that of the whole word
        and those it depends on, 0 for the others. A prefix that was encoded before ends the
        search; its length and ids come second and third. Of the pieces that end a prefix, longer ones are
        tried first."""
        ending = dict(reversed(list(self.found.iter(word))))  # the longest match at each place
        last, apart, size = [0] * (len(word) + 1), self.apart, len(self.pieces)
        known = {0: b""}
        open_at = [len(word)]
        while open_at:
            place = open_at[-1]
            for length, token in ending[place - 1]:
                start = place - length
                before = last[start]
                if start and not before:
                    ids = self.parts.get(word[:start]) if start <= REMEMBERED_LENGTH else None
                    if ids is None:
                        open_at.append(start)
                        break
                    known[start] = ids
                    before = last[start] = int.from_bytes(ids[-4:], "little")
                pair = before * size + token
                fits = apart.get(pair)
                if fits is None:
                    fits = self._know_pair(pair, before, token)
                if fits:
                    last[place] = token
                    open_at.pop()
                    break
        place = len(word)
        while place not in known:
            place -= len(self.pieces[last[place]])
        return last, place, known[place]

    def _know_pair(self, pair: int, before: int, token: int) -> bool:
        if len(self.apart) >= KNOWN_PAIRS:
            self.apart.clear()
        fits = self.apart[pair] = self._stay_apart(self.pieces[before] if before else "", self.pieces[token])
        return fits

    def prefix_counts(self, part: str) -> np.ndarray:
        """The number of tokens of each prefix of a word with the spaces before it, the empty one
        first. Entry by entry, that is one more than the prefix its last token leaves over."""
        ending = dict(reversed(list(self.found.iter(part))))
        last, counts, size = [0] * (len(part) + 1), [0] * (len(part) + 1), len(self.pieces)
        for place, letter in enumerate(part, 1):
            if letter not in self.ids:  # written as bytes, which never merge
                counts[place] = counts[place - 1] + len(letter.encode())
                continue
            for length, token in ending[place - 1]:
                before = last[place - length]
                pair = before * size + token
                fits = self.apart.get(pair)
                if self._know_pair(pair, before, token) if fits is None else fits:
                    last[place], counts[place] = token, counts[place - length] + 1
                    break
        return np.array(counts)

    def _encode_part(self, part: str) -> bytes:
        """The ids of a word with the spaces before it, as little-endian 32-bit integers."""
        word = part.lstrip(SPACE)
        if not (word.isascii() and word.isalpha()):
            cuts = [i for i in range(1, len(part)) if part[i - 1: i + 1] not in self.neighbours]
            if cuts:
                return b"".join([self.parts[part[a:b]] for a, b in zip([0, *cuts], [*cuts, len(part)])])
            if len(part) == 1 and part not in self.ids:
                return np.array([self.bytes[b] for b in part.encode()], dtype="<i4").tobytes()
        last, start, known = self.last_tokens(part)
        ids, place = [], len(part)
        while place > start:
            ids.append(last[place])
            place -= len(self.pieces[last[place]])
        return known + struct.pack(f"<{len(ids)}i", *reversed(ids))

    def encode(self, text: str) -> bytes:
        """All ids of ``text``, as little-endian 32-bit integers, without an end id."""
        if not text:
            return b""
        # The library itself puts a space before a text.
        return b"".join(map(self.parts.__getitem__, _PART.findall(SPACE + text.replace(" ", SPACE))))


def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of ``model``, kept by a worker from task to task."""
    return held_by_worker(("pieces", hash(model)), lambda: PieceEncoder(model))


def _in_slices(sizes: list[int], most: int = SLICE_CHARACTERS) -> Iterator[slice]:
    """Runs of rows of about ``most`` in all; a larger row comes alone."""
    low, total = 0, 0
    for row, size in enumerate(sizes):
        if row > low and total + size > most:
            yield slice(low, row)
            low, total = row, 0
        total += size
    if sizes:
        yield slice(low, len(sizes))


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids): the ids of every text of ``documents`` with the end id after them.

    An empty or null text has the end id alone. Repeated rows and a null doc_id are kept. Other
    columns of ``documents`` are not used.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shipped.value)
        end = np.array([encoder.end], dtype="<i4").tobytes()
        for batch in batches:
            texts = batch.column("text")
            for rows in _in_slices([len(text.as_py() or "") for text in texts]):
                codes = [encoder.encode(text.as_py() or "") + end for text in texts[rows]]
                bounds = np.cumsum([0, *map(len, codes)]) // 4
                ids = pa.array(np.frombuffer(b"".join(codes), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)],
                    names=["doc_id", "ids"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, what the library makes of the ids again. Begin
    and end ids leave no trace; no ids or null give an empty text."""
    shipped = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=shipped.value)
        for batch in batches:
            ids = batch.column("ids")
            for rows in _in_slices([len(row.as_py() or ()) if not row.is_valid else len(row) for row in ids]):
                texts = [library.decode(row.as_py() or []) for row in ids[rows]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], ids[rows], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"]
                )

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encode_and_decode_documents(spark: SparkSession, data_dir: str, model: str = "piece_bpe_32k.model",
                                tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document of ``data_dir`` and decode it again, with a digest of its ids and
    one of the decoded text."""
    pieces = tokenizer_file(model, tokenizer_dir)
    both = decode_pieces(encode_pieces(read_table(spark, data_dir, "documents"), pieces), pieces)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
