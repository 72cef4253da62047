"""Imputation levels that are kept up to date as receipts are delivered.

A delivery adds its own sums, counts and value histograms to a store; what is there is
never rewritten. Means of levels 2 to 7 come from summing all deliveries' sums. Level 1
depends on each category's modes: where a delivery leaves them as they were, it adds the
clipped sums of its own rows; where a mode moves, the category is clipped anew from its stored
histogram and its earlier sums no longer count. Fact rows of earlier deliveries, and the
histograms of categories that a delivery doesn't touch, are not read.

A delivery counts once its name is in the store's list of deliveries, which is written last.
So one that failed half-way can be sent again, and one sent twice changes nothing. Deliveries
must come one at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import imputation as imp
from tillroll.sinks.catalog import computed_once

#: Categories are dealt to so many folders, so that those a delivery doesn't touch are left unread.
BUCKETS = 64

#: What a delivery's fact rows must have. They are read twice, so they should be stored.
FACT_COLUMNS = ("retailer_id", "gender", "education", "state", "retailer_type", "global_product_id", "brand_id",
                "primary_category_id", "price", "quantity")

_DELIVERIES = "delivery string, run string, number long"
_KEYS = "primary_category_id string, retailer_id string, global_product_id string"
_SCHEMAS = {
    "sums": ", ".join(f"{k} string" for k in imp.level_key_columns()) + ", sp decimal(28,4), sq decimal(28,4), n long, gid long, run string",
    "histogram": f"{_KEYS}, price decimal(18,4), quantity decimal(18,4), n long, run string, bucket int, measure string, value decimal(18,4)",
    "modes": "primary_category_id string, mode_price decimal(18,4), mode_quantity decimal(18,4), since long, number long, run string",
    "pairs": f"{_KEYS}, since long, sp decimal(38,4), np long, sq decimal(38,4), nq long, run string",
}
_PAIR = ["primary_category_id", *imp.LEVEL1_KEYS]
_MODES = ["mode_price", "mode_quantity"]


def _deliveries(spark: SparkSession, store: str) -> list:
    try:
        return spark.read.schema(_DELIVERIES).parquet(f"{store}/deliveries").collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):  # nothing delivered yet
            return []
        raise


def _bucket():
    return F.pmod(F.xxhash64("primary_category_id"), F.lit(BUCKETS)).cast("int")


def _of_runs(spark: SparkSession, store: str, table: str, runs: list[str]) -> DataFrame:
    return spark.read.schema(_SCHEMAS[table]).parquet(f"{store}/{table}").where(F.col("run").isin(runs))


def _histogram(spark: SparkSession, store: str, runs: list[str]) -> DataFrame:
    """How often each pair of price and quantity occurs. Older stores have a row per ``measure`` and
    ``value`` instead; the other measure is null then, which neither modes nor sums count."""
    rows = _of_runs(spark, store, "histogram", runs)
    return rows.withColumns({m: F.coalesce(F.col(m), F.when(F.col("measure") == m, F.col("value"))) for m in ("price", "quantity")}).drop("measure", "value")


def _clipped_sums(histogram: DataFrame, modes: DataFrame) -> DataFrame:
    """Sums and counts of clipped values per category, retailer and UPC, from a histogram of their values."""
    base = histogram.where("global_product_id is not null").join(modes, "primary_category_id")
    columns = {}
    for measure, letter in (("price", "p"), ("quantity", "q")):
        own = imp.clip(F.col(measure), F.col(f"mode_{measure}"))
        columns[f"s{letter}"] = F.sum(own * F.col("n").cast("decimal(18,0)")).cast("decimal(38,4)")
        columns[f"n{letter}"] = F.coalesce(F.sum(F.when(own.isNotNull(), F.col("n"))), F.lit(0))
    return base.groupBy(*_PAIR, "since").agg(*(c.alias(name) for name, c in columns.items()))


def _latest_modes(modes: DataFrame) -> DataFrame:
    latest = F.max(F.struct("number", *_MODES, "since")).alias("m")
    return modes.groupBy("primary_category_id").agg(latest).select("primary_category_id", "m.mode_price", "m.mode_quantity", "m.since")


def add_delivery(spark: SparkSession, store: str, delivery: str, facts: DataFrame) -> bool:
    """Adds the fact rows of a delivery to the store; returns whether it was new.

    ``store`` is a folder of the store's own. Rows with nulls count as they do in a full run;
    a delivery without rows is noted and changes nothing.
    """
    store = store.rstrip("/")
    earlier = _deliveries(spark, store)
    if delivery in {d.delivery for d in earlier}:
        return False
    run, number = f"run-{uuid.uuid4().hex}", 1 + max((d.number for d in earlier), default=0)
    runs = [d.run for d in earlier]
    facts = facts.select(*FACT_COLUMNS)

    def add(table: str, rows: DataFrame, *partitions: str) -> None:
        rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run", *partitions).parquet(f"{store}/{table}")

    add("sums", imp.mean_level_stats(facts))
    values = facts.where("primary_category_id is not null").groupBy(*_PAIR, "price", "quantity").agg(F.count(F.lit(1)).alias("n"))
    add("histogram", values.withColumn("bucket", _bucket()), "bucket")

    own = _histogram(spark, store, [run])
    touched = own.select("primary_category_id").distinct()
    buckets = [r.bucket for r in own.select("bucket").distinct().collect()]
    histogram = _histogram(spark, store, [*runs, run]).where(F.col("bucket").isin(buckets)).join(touched, "primary_category_id", "left_semi")
    values = histogram.select("primary_category_id", "n", F.inline(F.array(
        *(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("price", "quantity")))))
    modes = imp.modes_of_counts(values.groupBy("primary_category_id", "measure", "value").agg(F.sum("n").alias("count")))
    if runs:
        before = _latest_modes(_of_runs(spark, store, "modes", runs)).toDF("primary_category_id", "_price", "_quantity", "_since")
        same = F.col("_since").isNotNull() & F.col("mode_price").eqNullSafe(F.col("_price")) & F.col("mode_quantity").eqNullSafe(F.col("_quantity"))
        modes = modes.join(before, "primary_category_id", "left").withColumn("since", F.when(same, F.col("_since")).otherwise(number))
    else:
        modes = modes.withColumn("since", F.lit(number))
    modes = computed_once(modes.select("primary_category_id", *_MODES, F.col("since").cast("long"), F.lit(number).cast("long").alias("number")), "modes")
    add("modes", modes)
    moved, kept = modes.where(F.col("since") == number).drop("number"), modes.where(F.col("since") < number).drop("number")
    add("pairs", _clipped_sums(histogram, moved).unionByName(_clipped_sums(own, kept)))
    spark.createDataFrame([(delivery, run, number)], _DELIVERIES).write.mode("append").parquet(f"{store}/deliveries")
    return True


def current_levels(spark: SparkSession, store: str) -> dict[int, DataFrame]:
    """The seven imputation levels of all deliveries so far, as a full run over them would give."""
    store = store.rstrip("/")
    runs = [d.run for d in _deliveries(spark, store)]
    if not runs:
        raise ValueError(f"nothing has been delivered to {store}")
    modes = _latest_modes(_of_runs(spark, store, "modes", runs))
    # stored, since the totals per UPC and per retailer are summed from them too
    pairs = computed_once(_of_runs(spark, store, "pairs", runs).join(modes, ["primary_category_id", "since"]).groupBy(*imp.LEVEL1_KEYS)
                          .agg(*(F.sum(c).alias(c) for c in ("sp", "np", "sq", "nq")), *(F.min(m).alias(f"min_{m}") for m in _MODES)), "pairs")
    sums = _of_runs(spark, store, "sums", runs)
    keys = [c for c in sums.columns if c not in ("sp", "sq", "n", "run")]
    return {1: imp.means_of_pairs(pairs), **imp.levels_from_stats(sums.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("sp", "sq", "n"))))}
