"""Finding benchmark passages inside training documents.

A passage is looked for in windows as long as the benchmark item. Every window and item gets
a 64-bit SimHash of its weighted shingles, and a plain one where their weights differ; an
index over blocks of the fingerprints finds all items within a Hamming radius of a window, and
their exact similarity decides.

A window can only reach the similarity if it shares shingles with the item, so windows are
made only where a document has one, placed so that the shared shingle lies where the item
has it. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators.joins import checked_broadcast, join_small
from riffle.session import cut_lineage
from riffle.sources.tables import read_table

SHINGLE_WORDS = 5
# Each of the 8 blocks of 8 bits is looked up with up to 2 bits changed. Fingerprints that
# differ in up to 8 x 3 - 1 bits have a block with at most 2 changes, so all are found.
BLOCKS, BLOCK_BITS, BLOCK_CHANGES = 8, 8, 2
RADIUS = BLOCKS * (BLOCK_CHANGES + 1) - 1
_MASKS = [m for m in range(1 << BLOCK_BITS) if m.bit_count() <= BLOCK_CHANGES]


def _word_hashes(text: Column) -> Column:
    """Hashes of the words: runs of letters, marks and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _shingle_at(words: str, i: Column) -> Column:
    return F.xxhash64(*[F.get(F.col(words), i + k) for k in range(SHINGLE_WORDS)])


def _shingles(words: str, start: Column, n_words: Column) -> Column:
    """Distinct shingles of ``n_words`` words from ``start`` on."""
    places = F.sequence(start, start + n_words - SHINGLE_WORDS)
    return F.array_distinct(F.transform(places, lambda i: _shingle_at(words, i)))


def _simhash(weighted: Column, plain: bool) -> Column:
    """The SimHash of an array of (shingle, weight): bit b is set where the weights of the
    shingles with that bit outweigh the others. All weigh the same if it is ``plain``."""

    def bit(b: Column) -> Column:
        signed = F.transform(weighted, lambda s: (F.lit(1.0) if plain else s["weight"]) * (F.getbit(s["shingle"], b) * 2 - 1))
        total = F.aggregate(signed, F.lit(0.0), lambda a, x: a + x)
        return F.when(total > 0, F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"),
                       lambda a, x: a.bitwiseOR(x))


def _block_values(fingerprint: Column) -> Column:
    """(block, value) for each block of the fingerprint."""
    return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda b: F.struct(
        b.alias("block"),
        F.call_function("shiftright", fingerprint, b * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("value"),
    ))


def _weighted(rows: DataFrame, weights: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``weighted``: an array of (shingle, weight) from one of shingles, with a null
    weight where no item has the shingle, and ``prints``: its fingerprints. In these, such
    shingles have the mean weight of the others."""
    each = rows.select(*keys, F.explode("shingles").alias("shingle")).join(weights, "shingle", "left")
    sets = each.groupBy(*keys).agg(
        F.array_sort(F.collect_set(F.struct("shingle", "weight"))).alias("weighted"), F.avg("weight").alias("_mean")
    ).withColumn("_filled", F.transform("weighted", lambda s: F.struct(
        s["shingle"].alias("shingle"), F.coalesce(s["weight"], "_mean", F.lit(1.0)).alias("weight")
    )))
    filled = F.col("_filled")
    plain = _simhash(filled, plain=True)
    prints = F.when(F.size(F.array_distinct(filled["weight"])) == 1, F.array(plain)).otherwise(
        F.array_distinct(F.array(plain, _simhash(filled, plain=False)))
    )
    return sets.select(*keys, "weighted", prints.alias("prints"))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity) for each passage of an item in a
    document, the most similar window of each document and item.

    Words are runs of letters and digits in lower case. Similarity is the part of all their
    five-word shingles that window and item share, by number or by weight, whichever is more.
    A shingle weighs 1 / the number of different item texts with it, so changes to stock
    phrases count little; one that the item lacks weighs at most the mean of the item's own.
    By number, slightly changed passages are found also where many items are alike. Items
    with fewer than five words are too short to tell from chance and match nothing, as do
    empty and null texts. Repeated items and documents give one row. Rows with a null doc_id
    or item_id are left out, and other columns are not used.
    """
    items = cut_lineage(
        benchmark.where("item_id IS NOT NULL").select("item_id", _word_hashes(F.col("text")).alias("words"))
        .where(F.size("words") >= SHINGLE_WORDS).distinct()
        .withColumn("n_words", F.size("words"))
        .withColumn("shingles", _shingles("words", F.lit(0), F.col("n_words")))
    )
    shortest = items.agg(F.min("n_words")).first()[0] or SHINGLE_WORDS
    # A similar window lacks less than a ninth of the item's shingles, so looking at every
    # fourth place (more often for short items) still meets one that both have.
    stride = max(1, min(4, (shortest - SHINGLE_WORDS + 1) // 3)) if similarity >= 0.8 else 1
    weights = cut_lineage(items.select("words", "shingles").distinct().select(F.explode("shingles").alias("shingle"))
                          .groupBy("shingle").agg((1 / F.count(F.lit(1))).alias("weight")))
    places = items.select("n_words", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.col("n_words") - SHINGLE_WORDS), lambda i: _shingle_at("words", i)
    )).alias("item_place", "shingle")).distinct()

    # Rows that share a doc_id are told apart by their text.
    texts = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_id")
    )
    worded = texts.select("doc_id", "text_id", _word_hashes(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    looks = F.transform(
        F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS, F.lit(stride)),
        lambda i: F.struct(i.alias("place"), _shingle_at("words", i).alias("shingle")),
    )
    met = worded.select("doc_id", "text_id", F.explode(looks).alias("look")).select("doc_id", "text_id", "look.*").join(
        checked_broadcast(places), "shingle"
    )
    starts = cut_lineage(
        met.select("doc_id", "text_id", "n_words",
                   F.greatest(F.col("place") - F.col("item_place"), F.lit(0)).alias("start_word")).distinct()
    )
    spots = starts.groupBy("doc_id", "text_id").agg(F.collect_set(F.struct("start_word", "n_words")).alias("spots"))
    windows = join_small(texts, spots, ["doc_id", "text_id"]).select(
        "doc_id", "text_id", "spots", _word_hashes(F.col("text")).alias("words")
    ).select("doc_id", "text_id", "words", F.explode("spots").alias("spot")).select(
        "doc_id", "text_id", "spot.*", "words", F.least(F.col("spot.n_words"), F.size("words") - F.col("spot.start_word")).alias("n")
    ).where(F.col("n") >= SHINGLE_WORDS).select(
        "doc_id", "text_id", "start_word", "n_words", _shingles("words", F.col("start_word"), F.col("n")).alias("shingles")
    )
    window = ["doc_id", "text_id", "start_word", "n_words"]
    prints = cut_lineage(_weighted(windows, weights, window))
    item_prints = cut_lineage(_weighted(items, weights, ["item_id", "n_words"]))
    changed = item_prints.select("item_id", "n_words", F.explode("prints").alias("item_print")).select(
        "*", F.explode(_block_values(F.col("item_print"))).alias("b")
    )
    index = changed.select(
        "item_id", "n_words", "item_print", F.col("b.block").alias("block"),
        F.explode(F.transform(F.array(*map(F.lit, _MASKS)), lambda m: F.col("b.value").bitwiseXOR(m.cast("long")))).alias("value"),
    )
    near = (
        prints.select(*window, F.explode("prints").alias("print"))
        .select("*", F.explode(_block_values(F.col("print"))).alias("b"))
        .select(*window, "print", "b.*").join(index, ["n_words", "block", "value"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select(*window, "item_id").distinct()
    )

    def total(weights: Column) -> Column:
        return F.aggregate(weights, F.lit(0.0), lambda a, w: a + w)

    both = near.join(prints, window).join(
        item_prints.select("item_id", "n_words", F.col("weighted").alias("item_weighted"),
                           total(F.col("weighted.weight")).alias("item_weight")), ["item_id", "n_words"]
    ).withColumn("shared", F.array_intersect("weighted", "item_weighted")).withColumn(
        "other", F.array_except("weighted", "item_weighted")
    )
    mean = F.col("item_weight") / F.size("item_weighted")
    other = total(F.transform("other", lambda s: F.least(s["weight"], mean)))  # the mean for a null weight
    share = F.greatest(
        F.size("shared") / (F.size("item_weighted") + F.size("other")),
        total(F.col("shared.weight")) / (F.col("item_weight") + other),
    )
    found = both.select("doc_id", "item_id", "start_word", "n_words", share.alias("similarity")).where(
        F.col("similarity") >= similarity
    )
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("s"), "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.s")).alias("start_word"), "best.n_words", "best.similarity"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages of ``benchmark`` in the documents of ``data_dir``."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
