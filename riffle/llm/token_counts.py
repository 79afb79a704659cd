"""Exact token counts for every prefix of a text, found in one pass.

No piece of these vocabularies reaches from a word into the space after it, so the token
count of a prefix that ends with a word is that of the prefix before it plus the word's own.
One running sum per text therefore holds the exact count at every word end. Inside the one
word where a budget ends, the count of each prefix follows from that of a shorter one. Where to
cut a text for a budget, or what a cut text costs, is so known without encoding it again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm.piece_tokens import PieceEncoder
from riffle.llm.tokenizing import Remembered, held_by_worker, tokenizer_file
from riffle.sources.tables import read_table

SPACE = "▁"  # how the pieces write a space; a text that holds it means a space too
_PART = re.compile(" +[^ ]*")


def prefix_counter(model: bytes) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """A function from a text to the ends of its words (in code points, with the spaces
    before them) and the token count of the text up to each. ``model`` is a SentencePiece
    model whose pieces have spaces only in front."""
    return held_by_worker(("prefix counts", hash(model)), lambda: _prefix_counter(model))


def _prefix_counter(model: bytes) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(len(pieces))]
    if any(SPACE in name.lstrip(SPACE) for name in names):
        raise ValueError("a piece of this model reaches across a space")
    one_space = len(pieces.encode("a ")) - len(pieces.encode("a"))

    def count(part: str) -> int:
        # The library itself puts a space before a text, unless the text is empty.
        return len(pieces.encode(part[1:])) if len(part) > 1 else one_space

    parts = Remembered(count)

    def prefixes(text: str) -> tuple[np.ndarray, np.ndarray]:
        if not text:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        found = _PART.findall(" " + text.replace(SPACE, " "))
        ends = np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found))) - 1
        return ends, np.cumsum(np.fromiter(map(parts.__getitem__, found), dtype=np.int64, count=len(found)))

    return prefixes


def prefix_token_counts(documents: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_bytes, prefix_ends, prefix_tokens) per row of ``documents``.

    ``prefix_tokens[i]`` is the exact number of tokens of the first ``prefix_ends[i]`` code
    points; the last entries are those of the whole text. An empty or null text has empty
    arrays. Repeated rows and a null doc_id are kept. Other columns are not used.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = prefix_counter(shipped.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = batch.slice(low, 256)
                ends, tokens = zip(*[prefixes(text.as_py() or "") for text in rows.column("text")])
                bounds = pa.array(np.cumsum([0, *map(len, ends)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("n_bytes"),
                     *[pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x))) for x in (ends, tokens)]],
                    names=["doc_id", "n_bytes", "prefix_ends", "prefix_tokens"],
                )

    rows = documents.select(
        F.col("doc_id").cast("long"), "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    )
    return rows.mapInArrow(count, "doc_id long, n_bytes long, prefix_ends array<long>, prefix_tokens array<long>")


def token_count() -> Column:
    """The token count of the whole text, from its prefix counts."""
    return F.coalesce(F.try_element_at("prefix_tokens", F.lit(-1)), F.lit(0))


def cut_for_budget(most_tokens: int) -> Column:
    """How many code points of the text fit into ``most_tokens``, cut after a word."""
    fitting = F.size(F.filter("prefix_tokens", lambda n: n <= most_tokens))
    return F.when(fitting > 0, F.element_at("prefix_ends", F.greatest(fitting, F.lit(1)))).otherwise(0)


def cut_texts(documents: DataFrame, model: bytes, most_tokens: int) -> DataFrame:
    """(doc_id, fitting, n_tokens): the longest start of each text of ``documents`` that has at most
    ``most_tokens`` tokens, in code points, and its number of tokens. It may end inside a word.

    Null and empty texts have 0 of both. Repeated rows and a null doc_id are kept. Other columns
    are not used. ``model`` is as for ``encode_pieces``.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = shipped.value
        prefixes, pieces = held_by_worker(("cuts", hash(data)), lambda: (_prefix_counter(data), PieceEncoder(data)))
        longest = max(map(len, pieces.ids))

        def longest_start(text: str) -> tuple[int, int]:
            ends, tokens = prefixes(text)
            whole = int(np.searchsorted(tokens, most_tokens, "right"))
            end, used = (int(ends[whole - 1]), int(tokens[whole - 1])) if whole else (0, 0)
            if whole == len(ends) or used == most_tokens:
                return end, used
            # The library itself puts a space before a text; it is no code point of it.
            part = (" " + text)[end + (whole > 0): int(ends[whole]) + 1][: (most_tokens - used) * longest + 1]
            counts = pieces.prefix_counts(part.replace(" ", SPACE))
            inside = int(np.flatnonzero(counts <= most_tokens - used)[-1])
            inside_text = inside if whole else max(inside - 1, 0)
            return end + inside_text, used + int(counts[inside]) if inside_text else used

        for batch in batches:
            found = [longest_start(text.as_py() or "") for text in batch.column("text")]
            columns = [pa.array([row[i] for row in found], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "fitting", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, fitting long, n_tokens long")


def documents_over_limit(spark: SparkSession, data_dir: str, model: str = "piece_bpe_32k.model",
                         tokenizer_dir: str | None = None, most_tokens: int = 4096) -> DataFrame:
    """Count the tokens of every document of ``data_dir`` and mark those over the limit."""
    counts = prefix_token_counts(read_table(spark, data_dir, "documents"), tokenizer_file(model, tokenizer_dir))
    return counts.select("doc_id", "n_bytes", token_count().alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > most_tokens
    )
