"""Token ids on disk as directly addressable codes.

An id is split into 8-bit chunks. Level 0 holds the lowest chunk of every id, and a bitmap
says which ids go on; level 1 holds the next chunk of only those, and so on. Beside each
bitmap a directory holds the number of set bits before every 512th bit. So token ``i`` of a
block is found by one look at each level, without decoding its neighbours, and frequent
(small) ids take one byte.

The file format is a Parquet table of blocks in ascending doc_id order (``blocks``) and a
small table that says how many tokens come before each part (``parts``). Blocks hold about a
million tokens and never split a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffle.llm.tokenizing import id_encoder, tokenizer_file
from riffle.session import run_folder
from riffle.sources.tables import read_table

BLOCK_TOKENS = 1 << 20
RANK_BITS = 512
END_OF_DOCUMENT = 2

_LEVELS = pa.list_(pa.struct([("chunks", pa.binary()), ("goes_on", pa.binary()), ("ranks", pa.binary())]))
_BLOCK_SCHEMA = (
    "part int, start long, n_tokens long, doc_ids array<long>, doc_starts array<long>,"
    " levels array<struct<chunks: binary, goes_on: binary, ranks: binary>>"
)


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of unsigned 32-bit ids, lowest chunks first."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        goes_on = rest > 255
        ones = np.add.reduceat(goes_on, np.arange(0, len(rest), RANK_BITS), dtype=np.uint32) if len(rest) else rest
        levels.append({
            "chunks": (rest & 255).astype(np.uint8).tobytes(),
            "goes_on": np.packbits(goes_on, bitorder="little").tobytes(),
            "ranks": (np.cumsum(ones, dtype=np.uint32) - ones).astype("<u4").tobytes(),
        })
        rest = rest[goes_on] >> 8
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block."""
    ids = np.zeros(0, dtype=np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], dtype=np.uint8)
        goes_on = np.unpackbits(np.frombuffer(level["goes_on"], dtype=np.uint8), count=len(chunks), bitorder="little")
        whole = chunks.astype(np.uint32)
        whole[goes_on.astype(bool)] += ids << 8
        ids = whole
    return ids


def token_at(levels: list[dict[str, bytes]], i: int) -> int:
    """Token ``i`` of a block, from one chunk per level."""
    token = 0
    for depth, level in enumerate(levels):
        token |= level["chunks"][i] << (8 * depth)
        if not level["goes_on"][i >> 3] >> (i & 7) & 1:
            return token
        block = i // RANK_BITS
        bits = int.from_bytes(level["goes_on"][block * RANK_BITS // 8: (i >> 3) + 1], "little")
        before = bits & ((1 << (i - block * RANK_BITS)) - 1)
        i = int.from_bytes(level["ranks"][4 * block: 4 * block + 4], "little") + before.bit_count()
    raise ValueError("the last level goes on")


def write_token_codes(documents: DataFrame, path: str, tokenizer_json: bytes, spaces_separate: bool,
                      end_id: int = END_OF_DOCUMENT) -> None:
    """Encode every text of ``documents`` and write the ids to a new folder ``path``.

    Each document's ids are followed by ``end_id``; an empty or null text has that alone.
    Documents follow each other by doc_id; rows that repeat a doc_id are all written, one
    after another by text. Rows with a null doc_id are left out. ``spaces_separate``: see
    ``riffle.llm.tokenizing.id_encoder``. Other columns of ``documents`` are not used.
    """
    spark = documents.sparkSession
    shipped = spark.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids = id_encoder(shipped.value, spaces_separate)
        part, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        starts, codes = [0], bytearray()

        def block() -> pa.RecordBatch:
            levels = pack(np.frombuffer(bytes(codes), dtype="<u4"))
            row = {"part": part, "start": start, "n_tokens": starts[-1], "doc_ids": doc_ids, "doc_starts": starts[:-1]}
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), *[pa.array([row[k]], pa.int64()) for k in ("start", "n_tokens")],
                 *[pa.array([row[k]], pa.list_(pa.int64())) for k in ("doc_ids", "doc_starts")],
                 pa.array([levels], _LEVELS)],
                names=[*row, "levels"],
            )

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                codes += text_ids(text.as_py() or "")
                codes += end
                doc_ids.append(doc_id)
                starts.append(len(codes) // 4)
                if starts[-1] >= BLOCK_TOKENS:
                    yield block()
                    start += starts[-1]
                    doc_ids, starts, codes = [], [0], bytearray()
        if doc_ids:
            yield block()

    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, _BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    sizes = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks").groupBy("part").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_codes(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document of a folder of token codes: how many ids
    come before it, how many it has, and the ids as little-endian unsigned 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                raw = unpack(row["levels"]).astype("<u4").tobytes()
                bounds = [*row["doc_starts"], row["n_tokens"]]
                first = row["part_start"] + row["start"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([first + b for b in bounds[:-1]], pa.int64()),
                     pa.array([b - a for a, b in zip(bounds, bounds[1:])], pa.int64()),
                     pa.array([raw[4 * a: 4 * b] for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    parts = spark.read.schema("part int, part_start long").parquet(f"{path}/parts")
    return blocks.join(parts, "part").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def encoded_documents(documents: DataFrame, tokenizer: str = "word_bpe_49k.json",
                      tokenizer_dir: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Write ``documents`` as token codes and return, from the files, (doc_id, start,
    n_tokens, ids_crc32), where the last is the CRC-32 of the document's ids."""
    spark = documents.sparkSession
    out = output_dir or f"{run_folder(spark, 'token_codes')}/tokens"
    write_token_codes(documents, out, tokenizer_file(tokenizer, tokenizer_dir), spaces_separate=True)
    return read_token_codes(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the documents of ``data_dir`` for training and read them back."""
    return encoded_documents(read_table(spark, data_dir, "documents"))
