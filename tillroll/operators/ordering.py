"""Exact row positions without moving all rows into one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.session import ensure_checkpoint_dir


def with_position(df: DataFrame, key: str, descending: bool = False,
                  nulls_first: bool = False, name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in the order of the column ``key``.

    Spark deals the rows out in ranges of the order, each range is numbered on
    its own, and a small table of the ranges' sizes gives each its offset. Ties
    in ``key`` are ordered by a hash of the row, so that even one value held by a
    large share of the rows spreads over several ranges.
    """
    kind = ("desc" if descending else "asc") + ("_nulls_first" if nulls_first else "_nulls_last")
    order = [getattr(F.col(key), kind)(), F.col("_tie")]
    ensure_checkpoint_dir(df.sparkSession)
    # kept, since Spark samples the ranges anew whenever it plans them
    ranged = (df.withColumn("_tie", F.xxhash64(*df.columns)).repartitionByRange(*order)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").count()
               .select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranged.withColumn("_place", place).join(offsets, "_range")
            .withColumn(name, (F.col("_offset") + F.col("_place")).cast("long"))
            .drop("_tie", "_range", "_offset", "_place"))
