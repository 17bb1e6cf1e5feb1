"""Dense global positions without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single
partition.  Instead the rows are range-partitioned and sorted, each row gets its
index inside its partition, and a tiny table of per-partition counts (one row
per partition, so its size is bounded by the partition count, not the data)
turns those indices into global positions.

The sorted rows are written to the shared folder before they are read twice (for
the counts and for the positions).  Spark samples range boundaries afresh for every
separate evaluation of a range shuffle, so two evaluations could cut the partitions
differently; reading one written copy keeps indices and counts consistent, survives
lost executors and leaves nothing in their memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based dense position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    result is deterministic.  Cost: one range shuffle and sort of ``df`` plus an
    aggregate over one row per partition."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged.withColumn("_part", F.shiftright("_mid", 33))
                               .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    starts = starts.select("_part", F.coalesce("_start", F.lit(0)).alias("_start"))
    return (ranged.join(F.broadcast(starts), "_part")
                  .withColumn(name, F.col("_start") + F.col("_idx"))
                  .drop("_mid", "_part", "_idx", "_start"))
