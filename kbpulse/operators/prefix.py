"""Running maximum over a long ordered sequence, safe against hot groups.

A window partitioned by the group alone puts a whole group in one task; one
group holding a third of a 100 TB table would not survive. Instead each group
is cut into chunks of consecutive rows:

1. per (group, chunk): running maximum of the earlier rows of the chunk, a
   window over at most ``chunk_rows`` rows;
2. per (group, chunk): the chunk's maximum (a partial aggregation), then the
   maximum of all earlier chunks via a window over the small chunk table;
3. the two are joined back on (group, chunk) and combined.

Groups are keyed by a struct, so NULL key parts compare equal and the join
reuses the window's hash partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_of_earlier_rows(
    df: DataFrame,
    keys: Sequence[str],
    major: str,
    minor: str,
    value: str,
    out: str,
    chunk_rows: int = 1 << 20,
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the earlier rows of the same
    group, rows ordered by (``major``, ``minor``); NULL for a group's first
    row. ``minor`` is a row number within ``major`` (e.g. row index within a
    file)."""
    g = df.withColumns(
        {
            "_group": F.struct(*[F.col(k) for k in keys]),
            "_major": F.col(major),
            "_chunk": F.floor(F.col(minor) / F.lit(chunk_rows)),
        }
    )
    chunk_key = ["_group", "_major", "_chunk"]
    within = Window.partitionBy(*chunk_key).orderBy(F.col(minor)).rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("_within", F.max(value).over(within))
    chunks = g.groupBy(*chunk_key).agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy("_group").orderBy("_major", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(*chunk_key, F.max("_chunk_max").over(before).alias("_earlier_chunks"))
    joined = g.join(chunks, on=chunk_key, how="inner")
    combined = F.greatest(F.col("_within"), F.col("_earlier_chunks"))
    return joined.withColumn(out, combined).drop("_group", "_major", "_chunk", "_within", "_earlier_chunks")
