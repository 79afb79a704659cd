"""Linking documents whose word n-gram sets overlap, as a blocked sparse matrix product.

Think of the incidence matrix of documents by n-grams. Its product with its transpose holds
the overlap of every pair of documents, and with the set sizes the Jaccard similarity.
Nearly all of that product lies below the threshold, and the set sizes say which part:

* Two sets of sizes a and b with similarity t or more differ in at most
  (a + b)(1 - t) / (1 + t) n-grams. If the n-grams are dealt over more column blocks than
  that, the blocks left over are the same in both documents. Every document therefore emits
  one hash per column block, and only documents that share enough of them are multiplied. A
  passage or line that thousands of documents quote does not make them meet.
* Documents that meet, directly or over others, form a group. Large groups are cut into
  tiles of bounded size whose sets are about equally large. Pairs of tiles whose sizes lie too
  far apart are left out; each other pair is one matrix product, and overlap counts are
  accumulated over blocks of columns. A group of any size is so spread over many tasks.

Copies (equal n-gram sets) are one row of the matrix. Components come from one spanning
forest per tile pair, so no list of all pairs is ever written.

Sets are compared by 64-bit hashes of their members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffle.llm.components import connected_components
from riffle.llm.tokenizing import forget_words
from riffle.llm.words import mix, shingle_sets, text_slices
from riffle.operators.joins import join_small
from riffle.session import cut_lineage, run_folder, write_table
from riffle.sources.tables import read_table

# A tile holds at most about this many n-grams and this many documents.
TILE_NGRAMS = 1 << 17
TILE_DOCUMENTS = 512
COLUMN_BLOCK = 4096
# Column blocks that a task gathers before it hands them on together.
HELD_BLOCKS = 500_000
# Sizes of one class differ by at most this factor; all its documents use the same blocks.
CLASS_WIDTH = 1.3


def _node(grams: np.ndarray) -> int:
    """The id of an n-gram set: equal sets share it."""
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _size_classes() -> np.ndarray:
    """The smallest set size of each class, for sets of up to 2^40 n-grams."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(max(lows[-1] + 1, int(lows[-1] * CLASS_WIDTH)))
    return np.array(lows)


_CLASS_LOWS = _size_classes()


def _blocks_of_class(size_class: int, percent: int) -> tuple[int, int, int]:
    """For the sets of a size class: the number of column blocks, how many of them can differ
    between two similar sets, and how many of the fullest ones must then be the same."""
    largest = int(_CLASS_LOWS[size_class + 1]) - 1
    differ = 2 * largest * (100 - percent) // (100 + percent)
    return differ + max(2, differ // 3) if differ else 1, differ, max(1, differ // 5)


def _block_hashes(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash per column block of a set and the size class it is for: that of the set, and
    those above where a larger set can still reach the threshold."""
    n, out, classes = len(grams), [], []
    c = int(np.searchsorted(_CLASS_LOWS, n, "right")) - 2
    while not out or 100 * n >= percent * int(_CLASS_LOWS[c + 1]):
        c += 1
        blocks, differ, same = _blocks_of_class(c, percent)
        which = (mix(grams + np.uint64(blocks)) % np.uint64(blocks)).astype(np.int64)
        sums = np.zeros(blocks, dtype=np.uint64)
        np.add.at(sums, which, mix(grams))
        tag = np.arange(blocks, dtype=np.uint64) + np.uint64(c << 40)
        # Blocks with few n-grams are the same in far too many sets, so the emptiest are left
        # out. Of two similar sets, take the one whose emptiest chosen block is fuller. At least
        # ``same`` of its chosen blocks are the same in the other, which chose them too.
        filled = np.bincount(which, minlength=blocks)
        least = np.partition(filled, blocks - differ - same)[blocks - differ - same]
        out.append(mix(sums + mix(tag))[filled >= least])
        classes.append(np.full(len(out[-1]), c, dtype=np.int32))
    return np.concatenate(out), np.concatenate(classes)


def ngram_sets(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, node): the size and the id of each document's n-gram set."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                sets = [(len(g), _node(g)) for g in shingle_sets(data, offsets, words)]
                n, node = zip(*sets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.array(n, pa.int64()), pa.array(node, pa.int64())],
                    names=["doc_id", "n_shingles", "node"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sizes, "doc_id long, n_shingles long, node long"
    )


def _shared_blocks(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(key, node, size_class, same) for every column block that two or more n-gram sets have.

    Blocks are dealt by their hash to find out which are shared. Documents read together send
    one of their sets for each block; the others are known to share it and are dealt evenly, so
    a block that very many sets have does not fill one task.
    """
    schema = "key long, node long, size_class int, several boolean, lead boolean"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        keys, classes, nodes, done = [], [], [], set()

        def found() -> pa.RecordBatch:
            key, node, size_class = np.concatenate(keys).view(np.int64), np.concatenate(nodes), np.concatenate(classes)
            order = np.argsort(key, kind="stable")
            key, node, size_class = key[order], node[order], size_class[order]
            lead = np.concatenate([[True], key[1:] != key[:-1]])
            several = ~lead | np.concatenate([~lead[1:], [False]])
            for held in (keys, classes, nodes, done):
                held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (key, node, size_class, several, lead)],
                names=["key", "node", "size_class", "several", "lead"],
            )

        for batch in batches:
            for _, data, offsets in text_slices(batch, "text"):
                for grams in shingle_sets(data, offsets, words):
                    if len(grams) and (node := _node(grams)) not in done:
                        done.add(node)
                        key, size_class = _block_hashes(grams, percent)
                        keys.append(key)
                        classes.append(size_class)
                        nodes.append(np.full(len(key), node, dtype=np.int64))
                if sum(map(len, keys)) > HELD_BLOCKS:
                    yield found()
        if keys:
            yield found()

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = np.array([_blocks_of_class(c, percent)[2] for c in range(len(_CLASS_LOWS) - 1)])
        alone, known = None, None  # the last run so far: its only set, or that it has several
        for batch in batches:
            key, node, size_class = (batch.column(c).to_numpy() for c in ("key", "node", "size_class"))
            several = batch.column("several").to_numpy(zero_copy_only=False)
            if not len(key):
                continue
            if alone is not None:
                key, node, size_class, several = (
                    np.concatenate([[x], rest]) for x, rest in zip(alone, (key, node, size_class, several))
                )
            first = np.concatenate([[True], key[1:] != key[:-1]])
            start = np.flatnonzero(first)
            met = np.minimum.reduceat(node, start) != np.maximum.reduceat(node, start)
            met |= np.logical_or.reduceat(several, start)
            met[0] |= key[0] == known
            alone = None if met[-1] else (key[-1], node[-1], size_class[-1], False)
            known = key[-1] if met[-1] else None
            new = first | np.concatenate([[True], node[1:] != node[:-1]])
            keep = met[np.cumsum(first) - 1] & new
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[keep]), pa.array(node[keep]), pa.array(size_class[keep].astype(np.int32)),
                 pa.array(same[size_class[keep]])],
                names=["key", "node", "size_class", "same"],
            )

    place = F.when(F.col("lead"), F.col("key")).otherwise(F.xxhash64("key", "node"))
    return (
        documents.select("text").mapInArrow(blocks, schema).repartition(place).sortWithinPartitions("key", "node")
        .mapInArrow(shared, "key long, node long, size_class int, same long")
    )


def _meetings(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (u, v) between n-gram sets that may be similar.

    Two similar sets have at least ``same`` blocks in common. Order the blocks of each set by
    how many sets have them: after leaving out the last ``same`` - 1, at least one common
    block is left in both. So sets meet over their rarest blocks, not over passages that many
    documents quote, and a set with fewer shared blocks meets none.
    """
    own = Window.partitionBy("node", "size_class")
    shared = _shared_blocks(documents, words, percent).repartition("node").distinct()
    shared = cut_lineage(shared.withColumn("n", F.count(F.lit(1)).over(own)).where("n >= same").drop("n"))
    holders = shared.groupBy("key").agg(F.count(F.lit(1)).alias("holders"), F.min("node").alias("v")).where("holders > 1")
    ranked = shared.join(holders, "key").select(
        F.col("node").alias("u"), "v", "same", F.count(F.lit(1)).over(own).alias("n"),
        F.row_number().over(own.orderBy("holders", "key")).alias("place"),
    )
    return ranked.where("place <= n - same + 1").select("u", "v").distinct()


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shared members of every two sets: the incidence matrix times its
    transpose, accumulated over blocks of columns. Columns with one entry are left out."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMN_BLOCK):
        lo, hi = np.searchsorted(column, [low, low + COLUMN_BLOCK])
        block = np.zeros((len(sets), min(COLUMN_BLOCK, int(column[-1]) + 1 - low)), dtype=np.float32)
        block[row[lo:hi], column[lo:hi] - low] = 1
        total += block @ block.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total.astype(np.int64)


def _tile_links(sets: list[np.ndarray], tiles: np.ndarray | None, copies: np.ndarray,
                percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set the first set of its component among these, and how many documents are
    linked to it: those of the other tile, or all where ``tiles`` is None."""
    size = np.array([len(s) for s in sets])
    shared = overlaps(sets)
    linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
    label = np.arange(len(sets))
    while True:
        near = np.where(linked, label[None, :], len(sets)).min(axis=1)
        near = near[near]
        if (near == label).all():
            break
        label = near
    if tiles is not None:
        linked &= tiles[:, None] != tiles[None, :]
    else:
        np.fill_diagonal(linked, False)
    return label, linked @ copies


def _links(groups: DataFrame, near: DataFrame, percent: int, words: int) -> DataFrame:
    """(node, root, n_links) per set and pair of tiles, from rows (group_id, size_class, tile, node,
    copies, text), one for each n-gram set; ``near`` has the tiles to pair the sets of a size class with."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                sets = list(shingle_sets(data, offsets, words))
                nodes = batch.column("node")[rows].to_pylist()
                kept = [batch.column(c)[rows] for c in ("group_id", "size_class", "tile", "node", "copies")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array([g.tobytes() for g in sets], pa.binary())],
                    names=["group_id", "size_class", "tile", "node", "copies", "grams"],
                ).filter(pa.array([_node(g) == node for g, node in zip(sets, nodes)]))

    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def links() -> pa.RecordBatch:
            (_, low, high), *_ = held[0]
            tiles, nodes, copies = (np.array(x, dtype=np.int64) for x in list(zip(*held))[1:4])
            sets = [np.frombuffer(h[4], dtype=np.uint64) for h in held]
            label, n = _tile_links(sets, tiles if low < high else None, copies, percent)
            return pa.RecordBatch.from_arrays(
                [pa.array(nodes), pa.array(nodes[label]), pa.array(n)], names=["node", "root", "n_links"]
            )

        for batch in batches:
            pairs = zip(*(batch.column(c).to_pylist() for c in ("group_id", "low", "high")))
            rest = zip(*(batch.column(c).to_pylist() for c in ("tile", "node", "copies", "grams")))
            for pair, row in zip(pairs, rest):
                if held and held[-1][0] != pair:
                    yield links()
                    held = []
                if not held or held[-1][2] != row[1]:  # a repeated row of the document
                    held.append((pair, *row))
        if held:
            yield links()

    sets = groups.mapInArrow(
        parts, "group_id long, size_class int, tile long, node long, copies long, grams binary"
    )
    return (
        join_small(sets, near, ["group_id", "size_class"]).withColumn("other", F.explode("others"))
        .select("group_id", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                "tile", "node", "copies", "grams")
        .repartition("group_id", "low", "high")
        .sortWithinPartitions("group_id", "low", "high", "tile", "node")
        .mapInArrow(product, "node long, root long, n_links long")
    )


def _place(grouped: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """``grouped`` (group_id, node, n, ...) with ``size_class`` and ``tile``; and (group_id, size_class,
    others), the tiles that hold sets of a size that can reach the threshold, those of the class included.

    The tiles are listed once per class, not per set: a large group has many of both."""

    def tiles(rows: DataFrame, *keys: str) -> DataFrame:
        by_size, by_number = F.sum("n") / TILE_NGRAMS, F.count(F.lit(1)) / TILE_DOCUMENTS
        return rows.groupBy(*keys).agg(F.ceil(F.greatest(by_size, by_number)).alias("n_tiles"),
                                       F.min("n").alias("least"), F.max("n").alias("most"))

    large = tiles(grouped, "group_id").select("group_id", (F.col("n_tiles") > 1).alias("large"))
    lows = F.array(*[F.lit(int(low)) for low in _CLASS_LOWS])
    size_class = F.when(F.col("large"), F.size(F.filter(lows, lambda low: low <= F.col("n")))).otherwise(0)
    classed = cut_lineage(join_small(grouped, large, "group_id").withColumn("size_class", size_class).drop("large"))
    cells = tiles(classed, "group_id", "size_class")
    # A group has one cell per size class at most.
    all_cells = cells.groupBy("group_id").agg(
        F.collect_list(F.struct("size_class", "n_tiles", "least", "most")).alias("cells")
    )
    near = F.filter("cells", lambda c: (100 * c["most"] >= percent * F.col("least"))
                    & (100 * F.col("most") >= percent * c["least"]))

    def number(size_class: Column, tile: Column) -> Column:
        return size_class.cast("long") * (1 << 32) + tile

    others = F.flatten(F.transform(near, lambda c: F.transform(
        F.sequence(F.lit(0).cast("long"), c["n_tiles"] - 1), lambda t: number(c["size_class"], t)
    )))
    own = number(F.col("size_class"), F.pmod(F.xxhash64("node"), F.col("n_tiles")))
    placed = join_small(classed, cells, ["group_id", "size_class"]).select(*grouped.columns, "size_class", own.alias("tile"))
    return placed, join_small(cells, all_cells, "group_id").select("group_id", "size_class", others.alias("others"))


def similar_documents(documents: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """One row per document: (doc_id, n_shingles, n_links, component_id).

    Two documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more. ``n_links`` counts the documents linked to this
    one; ``component_id`` is the smallest doc_id it reaches over links, itself included.

    Words are separated by spaces, tabs and line breaks, with A-Z lower-cased. A text with
    fewer words counts as one shingle. A document without words, or with a null text, has
    no shingles and no links. Rows with a null doc_id are left out; rows that share a doc_id
    each get their own row. Other columns of ``documents`` are not used.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    out = run_folder(spark, "similar_documents")
    members = write_table(ngram_sets(documents, words), f"{out}/sets")
    nodes = members.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n")
    )
    met = connected_components(_meetings(documents, words, percent))
    grouped = cut_lineage(nodes.join(met, "node").withColumnRenamed("component", "group_id"))
    placed, near = map(cut_lineage, _place(grouped, percent))
    # One text per set: rows that share a doc_id are told apart by their set.
    texts = join_small(documents, placed.drop("n"), "doc_id").select(
        "group_id", "size_class", "tile", "node", "copies", "text"
    )
    links = cut_lineage(_links(texts, near, percent, words))
    joined = connected_components(
        links.where("node <> root").select(F.col("node").alias("u"), F.col("root").alias("v"))
    )
    degree = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    classed = nodes.select("node", "doc_id", "copies").join(joined, "node", "left").join(degree, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    smallest = classed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answer = classed.join(smallest, "component").select("node", "n_links", "component_id")
    return members.join(answer, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def near_copies_by_trigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the documents of ``data_dir`` that share 90% of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), percent=90, words=3)
