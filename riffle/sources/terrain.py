"""The terrain cell export: positional column names, an explicit schema, validation.

The export is headerless; columns are, in order, ten measures, four wilderness-area flags,
forty soil-type flags and the cover-type label. Names and types come from this module,
never from schema inference, which would cost an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten measures, in export order.
MEASURES = [
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_fire_points",
]
WILDERNESS = [f"wilderness_area_{i}" for i in range(4)]
SOIL = [f"soil_type_{i}" for i in range(40)]
FLAGS = WILDERNESS + SOIL
FEATURES = MEASURES + FLAGS
LABEL = "cover_type"
CLASSES = list(range(1, 8))
# Label values are used as class indices, so probability vectors have a slot 0 that no
# class uses and one slot per class 1..7.
NUM_CLASS_SLOTS = 8

EXPORT_COLUMNS = FEATURES + [LABEL]
EXPORT_SCHEMA = T.StructType([T.StructField(c, T.IntegerType(), True) for c in EXPORT_COLUMNS])


def name_by_position(df: DataFrame) -> DataFrame:
    """Name the 55 columns of a positional export (``_c0`` ...) and cast them to int."""
    return df.toDF(*EXPORT_COLUMNS).select(*[F.col(c).cast("int").alias(c) for c in EXPORT_COLUMNS])


def invalid_reason(cells: DataFrame) -> Column:
    """Why a cell cannot be used, or null: a null measure or flag, a flag not 0/1, a group
    without exactly one hot flag, or a label outside 1..7."""
    null_measure = F.greatest(*[F.col(c).isNull() for c in MEASURES])
    null_flag = F.greatest(*[F.col(c).isNull() for c in FLAGS])
    bad_flag = F.greatest(*[~F.col(c).isin(0, 1) for c in FLAGS])
    hot_wild = sum(F.col(c) for c in WILDERNESS)
    hot_soil = sum(F.col(c) for c in SOIL)
    bad_label = F.col(LABEL).isNotNull() & ~F.col(LABEL).isin(*CLASSES)
    return (
        F.when(null_measure, "null measure")
        .when(null_flag, "null flag")
        .when(bad_flag, "flag not 0 or 1")
        .when(hot_wild != 1, "wilderness flags not one-hot")
        .when(hot_soil != 1, "soil flags not one-hot")
        .when(bad_label, "label outside 1..7")
    )


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per cell_id; repeated cells are identical copies."""
    return cells.dropDuplicates(["cell_id"])


def with_reason(cells: DataFrame) -> DataFrame:
    return distinct_cells(cells).withColumn("reason", invalid_reason(cells))


def labelled(checked: DataFrame) -> DataFrame:
    """Valid labelled cells, every column as exported except the label, as a double."""
    return checked.where(F.col("reason").isNull() & F.col(LABEL).isNotNull()).select(
        "cell_id", *FEATURES, F.col(LABEL).cast("double").alias(LABEL)
    )


def unlabelled(checked: DataFrame) -> DataFrame:
    """Valid cells without a label: the cells to predict."""
    return checked.where(F.col("reason").isNull() & F.col(LABEL).isNull()).select("cell_id", *FEATURES)


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def observations(cells: DataFrame) -> DataFrame:
    """Labelled, valid observations: one per cell_id, cover_type 1..7 as a double."""
    return labelled(with_reason(cells))


def read_terrain_csv(spark, paths: list[str] | str) -> tuple[DataFrame, DataFrame]:
    """Read headerless comma-separated terrain exports with an explicit schema.

    Returns (rows, quarantine). Lines are read as text and split here, so a line with the
    wrong number of fields or a non-integer field is kept aside with its text instead of
    being silently nulled. Empty fields are nulls.
    """
    lines = spark.read.text(paths)
    fields = F.split(F.col("value"), ",", -1)
    cols = [F.get(fields, i) for i in range(len(EXPORT_COLUMNS))]
    ok_count = F.size(fields) == len(EXPORT_COLUMNS)
    ok_ints = F.forall(fields, lambda f: (f == "") | f.rlike(r"^[+-]?[0-9]+\z") & f.try_cast("int").isNotNull())
    parsed = lines.select(
        "value",
        (ok_count & ok_ints).alias("_ok"),
        *[F.when(c != "", c.try_cast("int")).alias(name) for c, name in zip(cols, EXPORT_COLUMNS)],
    )
    rows = parsed.where("_ok").select(*FEATURES, F.col(LABEL).cast("double").alias(LABEL))
    return rows, parsed.where(~F.col("_ok")).select("value")
