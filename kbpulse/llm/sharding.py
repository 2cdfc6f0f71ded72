"""Documents in shards that lie close together in several metadata dimensions.

1. Every dimension is cut into levels that hold about equally many rows; the limits
   are quantiles of all rows. Text columns become numbers first, by the bytes that
   follow their common beginning, so their order is kept.
2. A row's levels name a cell of a grid, and the cell's place on a Hilbert curve the
   row's place in the order. Neighbours on the curve are neighbours in every dimension.
3. The order is cut into runs of equal length, one per shard. A file of a run covers a
   small range of each dimension, so a reader that filters by any of them skips most files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kbpulse.llm.store import saved, table

LEVEL_BITS = 6
SHARDS = 24
#: Bytes of a text that tell its place; a double holds 48 bits exactly.
KEY_BYTES = 6


def curve_places(levels: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of grid cells, given as one row of levels below ``2 ** bits`` per dimension."""
    x = levels.astype(np.int64)
    for bit in range(bits - 1, 0, -1):  # undo the turns of each quadrant, from the largest down
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            exchanged = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, exchanged)
            axis ^= exchanged
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turned = np.zeros_like(x[0])
    for bit in range(1, bits):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def _number(rows: DataFrame, name: str) -> Column:
    """A dimension as a double in the same order; null where it has no value."""
    column = F.col(name)
    if not isinstance(rows.schema[name].dataType, StringType):
        number = column.cast("timestamp").cast("double") if rows.schema[name].dataType.typeName() in ("date", "timestamp_ntz") else column.cast("double")
        return F.when(~F.isnan(number), number)
    ends = rows.agg(F.min(name), F.max(name)).first()
    shared = len(os.path.commonprefix([(end or "").encode() for end in ends]))
    key = F.hex(F.substring(column.cast("binary"), shared + 1, KEY_BYTES))
    return F.conv(F.rpad(key, 2 * KEY_BYTES, "0"), 16, 10).cast("double")


def curve_column(rows: DataFrame, dimensions: Sequence[str], bits: int = LEVEL_BITS) -> Column:
    """Each row's place on the curve through ``dimensions``. Looks at all rows once to find the levels."""
    numbers = [_number(rows, name) for name in dimensions]
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    limits = rows.agg(*[F.percentile_approx(number, shares, 10_000) for number in numbers]).first()
    limits = [np.array(found or [], float) for found in limits]  # a frequent value repeats, and takes as many levels as it has rows

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        levels = [np.searchsorted(found, column.fillna(-np.inf)) for found, column in zip(limits, columns, strict=True)]
        return pd.Series(curve_places(np.array(levels), bits))

    return place(*numbers)


def sharded(rows: DataFrame, dimensions: Sequence[str], shards: int = SHARDS, ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, without gaps from 0).

    Shards are runs of the Hilbert order of ``dimensions`` (numbers, times or texts; null
    lies lowest), and their row counts differ by one at most. With fewer rows than shards,
    some shards stay empty. ``ties`` names columns that order the rows of one cell; give
    columns that tell all rows apart, and a cell with very many rows spreads over tasks.
    Repeated rows each get a slot. Columns called ``shard`` or ``slot`` are replaced; all
    others stay. The rows move once, into sorted files in shared storage.
    """
    rows = rows.drop("shard", "slot")
    keys = ["_curve", *ties]
    placed = rows.withColumn("_curve", curve_column(rows, dimensions)).repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The number's upper part is the range the row lies in, its lower part the row's place there.
    placed = saved(placed.drop("_curve").withColumn("_place", F.monotonically_increasing_id()), "shards")
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    starts = sizes.selectExpr(
        "_part", "sum(_size) over (order by _part) - _size as _start", "sum(_size) over () as _rows"
    )  # one row per range, whatever the number of rows
    place = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    found = placed.join(F.broadcast(starts), part == F.col("_part")).withColumn("_place", place)
    shard = F.expr(f"_place * {shards} div _rows")
    return (
        found.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.expr(f"_place - (shard * _rows + {shards - 1}) div {shards}"))
        .drop("_place", "_part", "_start", "_rows")
    )


def write_shards(rows: DataFrame, path: str, dimensions: Sequence[str], shards: int = SHARDS, ties: Sequence[str] = ()) -> None:
    """Write ``rows`` as one Parquet folder per shard, ``path/shard=<n>``; see ``sharded``."""
    sharded(rows, dimensions, shards, ties).write.partitionBy("shard").parquet(path, compression="zstd")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in shards of equal row counts, close in language, source and length.

    ``size`` is what a document takes on disk: the UTF-8 bytes of its text and 8 more.
    ``grown_shard`` is null: with one more shard, all runs are cut anew.
    """
    documents = sharded(table(spark, folder, "documents"), ["lang", "source", "n_chars"], ties=["doc_id"])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
