"""Seven-level imputation of item prices and quantities.

A missing or implausible value is replaced by the first level that has a value
for the row, in this order:

1. per retailer and UPC, a mean of mode-clipped values, falling back to the
   UPC at any retailer, then the retailer, then the lowest category mode;
2. per brand and primary category;
3. per customer gender, retailer type and brand;
4. per customer gender, retailer type and primary category;
5. per customer gender and receipt retailer id;
6. per customer gender, education and state;
7. per customer gender.

Levels 2-7 are plain means over fact rows whose price and quantity are both
present (outliers included). They are computed in one pass with grouping
sets. Level 1 is built from per (retailer, UPC) sums and counts that are
rolled up to the UPC and to the retailer, so no window ever has to hold all
rows of a hot UPC or retailer.

Lookups match on stored values: a level matches only when all its keys are
non-NULL and equal, so ``''`` matches ``''`` but NULL matches nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sizing import broadcast_if_small
from tillroll.sinks.catalog import computed_once

# Values above these limits are treated as implausible and imputed.
PRICE_LIMIT = 1000
QUANTITY_LIMIT = 50
# Item prices below this are trusted when a receipt total is rebuilt.
TRUSTED_ITEM_PRICE = 100
# Clip rule for level 1: keep a value less than this above the mode, replace
# a value more than this above the mode by the mode.
CLIP_GAP = 10

LEVEL1_KEYS = ("retailer_id", "global_product_id")
# Level tables of up to so many rows are sent to all tasks, so that the fact rows stay where they are.
SMALL_LEVEL_ROWS = 500_000


@dataclass(frozen=True)
class Level:
    number: int
    view_name: str
    keys: tuple[str, ...]


# The cascade, in order, with the names under which the levels are published.
LEVELS = (
    Level(1, "imputed_retailer_upc", LEVEL1_KEYS),
    Level(2, "imputed_brand_category", ("brand_id", "primary_category_id")),
    Level(3, "imputed_brand", ("gender", "retailer_type", "brand_id")),
    Level(4, "imputed_category", ("gender", "retailer_type", "primary_category_id")),
    Level(5, "imputed_retailer", ("gender", "retailer_id")),
    Level(6, "imputed_demographic", ("gender", "education", "state")),
    Level(7, "imputed_gender", ("gender",)),
)
MEAN_LEVELS = LEVELS[1:]


def level(number: int) -> Level:
    return LEVELS[number - 1]


# ---------------------------------------------------------------------------
# Category modes and clipping


def category_mode(facts: DataFrame) -> DataFrame:
    """Most frequent price and quantity per primary category.

    Each measure is counted per (category, value) with map-side combining,
    then the winner per category is the largest (present, count, -value)
    struct: the most frequent non-NULL value, the lowest on ties. A category
    whose values are all NULL gets a NULL mode. Values compare as numbers.
    """
    base = facts.filter(F.col("primary_category_id").isNotNull())
    values = base.select(
        "primary_category_id",
        F.inline(F.array(
            F.struct(F.lit("price").alias("measure"), F.col("price").alias("value")),
            F.struct(F.lit("quantity").alias("measure"), F.col("quantity").alias("value")))))
    return modes_of_counts(values.groupBy("primary_category_id", "measure", "value").count())


def modes_of_counts(counts: DataFrame) -> DataFrame:
    """Category modes from the ``count`` of each primary_category_id, measure and value."""
    def best(measure: str) -> Column:
        ranked = F.struct(F.col("value").isNotNull().alias("present"), F.col("count"),
                          (-F.col("value")).alias("neg_value"))
        return F.max(F.when(F.col("measure") == measure, ranked))

    modes = counts.groupBy("primary_category_id").agg(
        best("price").alias("_p"), best("quantity").alias("_q"))
    return modes.select(
        "primary_category_id",
        F.when(F.col("_p.present"), -F.col("_p.neg_value")).alias("mode_price"),
        F.when(F.col("_q.present"), -F.col("_q.neg_value")).alias("mode_quantity"))


def clip(value: Column, mode: Column, replacement: Column | None = None) -> Column:
    """``value`` when it is less than CLIP_GAP above ``mode``; ``mode`` when it
    is more than CLIP_GAP above; NULL at exactly CLIP_GAP or when either is
    NULL. ``replacement`` substitutes the kept value (used to reproduce the
    as-written level 1, which keeps the price when clipping quantities)."""
    kept = value if replacement is None else replacement
    gap = value - mode
    return F.when(gap < CLIP_GAP, kept).when(gap > CLIP_GAP, mode)


def clip_to_mode(facts: DataFrame, modes: DataFrame, as_written: bool = False) -> DataFrame:
    """Level 1 base rows (UPC and primary category present) with their
    category's modes and clipped price and quantity.

    The modes are stored first: the planner then knows how few they are, and
    doesn't shuffle the rows to meet them.
    """
    base = facts.filter(F.col("global_product_id").isNotNull()
                        & F.col("primary_category_id").isNotNull())
    m = computed_once(modes, "modes").withColumnRenamed("primary_category_id", "_mode_category")
    joined = base.join(m, base["primary_category_id"] == m["_mode_category"], "left")
    quantity_kept = F.col("price") if as_written else None
    return joined.withColumns({
        "clipped_price": clip(F.col("price"), F.col("mode_price")),
        "clipped_quantity": clip(F.col("quantity"), F.col("mode_quantity"), quantity_kept),
    }).drop("_mode_category")


# ---------------------------------------------------------------------------
# Level 1


def _mean(total: str, count: str) -> Column:
    """Exact decimal sum divided by the count in double precision (a decimal
    division of a wide sum would be cut to six places); NULL for an empty
    group."""
    return F.col(total).cast("double") / F.nullif(F.col(count), F.lit(0)).cast("double")


def hierarchical_clipped_mean(clipped: DataFrame) -> DataFrame:
    """Level 1 per distinct (retailer_id, global_product_id) of the base rows.

    Per pair: sums and counts of clipped values and the lowest modes. Those
    are rolled up to the UPC and to the retailer (NULL retailer is a group of
    its own). Each mean skips NULLs.
    """
    sums = [F.sum("clipped_price").alias("sp"), F.count("clipped_price").alias("np"),
            F.sum("clipped_quantity").alias("sq"), F.count("clipped_quantity").alias("nq")]
    pairs = clipped.groupBy(*LEVEL1_KEYS).agg(
        *sums, F.min("mode_price").alias("min_mode_price"),
        F.min("mode_quantity").alias("min_mode_quantity"))
    # summed from the rows, not the pairs, which would be shuffled once more
    return means_of_pairs(pairs, {key: clipped.groupBy(key).agg(*sums) for key in LEVEL1_KEYS})


def means_of_pairs(pairs: DataFrame, totals: dict[str, DataFrame] | None = None) -> DataFrame:
    """Level 1 from the sums, counts and lowest modes of each (retailer_id, global_product_id).
    ``totals`` gives the sums and counts per retailer_id and per global_product_id, where they are at hand."""
    parts = ("sp", "np", "sq", "nq")
    totals = totals or {key: pairs.groupBy(key).agg(*(F.sum(c).alias(c) for c in parts)) for key in LEVEL1_KEYS}
    # stored, so that the planner knows how few UPCs and retailers there are and leaves the pairs where they are
    by_upc = computed_once(totals["global_product_id"].toDF("_upc", *(f"{c}_upc" for c in parts)), "upcs")
    by_retailer = computed_once(totals["retailer_id"].toDF("_ret", *(f"{c}_ret" for c in parts)), "retailers")
    out = (pairs.join(by_upc, pairs["global_product_id"] == by_upc["_upc"], "left")
           .join(by_retailer, pairs["retailer_id"].eqNullSafe(by_retailer["_ret"]), "left"))
    return out.select(
        *LEVEL1_KEYS,
        F.coalesce(_mean("sp", "np"), _mean("sp_upc", "np_upc"), _mean("sp_ret", "np_ret"),
                   F.col("min_mode_price").cast("double")).alias("avg_price"),
        F.coalesce(_mean("sq", "nq"), _mean("sq_upc", "nq_upc"), _mean("sq_ret", "nq_ret"),
                   F.col("min_mode_quantity").cast("double")).alias("avg_quantity"))


# ---------------------------------------------------------------------------
# Levels 2-7


def complete_rows(facts: DataFrame) -> DataFrame:
    """Fact rows whose cleaned price and quantity are both present."""
    return facts.filter(F.col("price").isNotNull() & F.col("quantity").isNotNull())


def mean_level(facts: DataFrame, number: int) -> DataFrame:
    """One mean level (2-7) by a plain grouped aggregate."""
    keys = level(number).keys
    return (complete_rows(facts).groupBy(*keys)
            .agg(F.sum("price").alias("sp"), F.sum("quantity").alias("sq"),
                 F.count(F.lit(1)).alias("n"))
            .select(*keys, _mean("sp", "n").alias("avg_price"),
                    _mean("sq", "n").alias("avg_quantity")))


def mean_level_stats(facts: DataFrame) -> DataFrame:
    """Sums and counts for levels 2-7 from one scan: a grouping-sets
    aggregate whose grouping id (``gid``) tells the levels apart (never their
    NULL keys)."""
    sets = [[F.col(k) for k in lv.keys] for lv in MEAN_LEVELS]
    return (complete_rows(facts).groupingSets(sets, *level_key_columns())
            .agg(F.sum("price").alias("sp"), F.sum("quantity").alias("sq"),
                 F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")))


def level_key_columns() -> list[str]:
    cols: list[str] = []
    for lv in MEAN_LEVELS:
        cols.extend(k for k in lv.keys if k not in cols)
    return cols


def level_gid(number: int) -> int:
    """grouping_id of a level: bit (len-1-i) is set for each key column i the
    level leaves out."""
    cols = level_key_columns()
    keys = level(number).keys
    return sum(1 << (len(cols) - 1 - i) for i, k in enumerate(cols) if k not in keys)


def levels_from_stats(stats: DataFrame) -> dict[int, DataFrame]:
    return {lv.number: stats.filter(F.col("gid") == level_gid(lv.number)).select(
        *lv.keys, _mean("sp", "n").alias("avg_price"), _mean("sq", "n").alias("avg_quantity"))
        for lv in MEAN_LEVELS}


def mean_levels(facts: DataFrame) -> dict[int, DataFrame]:
    """Levels 2-7 from one grouping-sets aggregate."""
    return levels_from_stats(mean_level_stats(facts))


# ---------------------------------------------------------------------------
# Lookup and cascade


def attach_levels(facts: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Add ``l{n}_price`` and ``l{n}_quantity`` for n = 1..7 to each fact row.

    Each level has one row per key combination, so rows never multiply.
    Most levels have few rows however many facts there are, and only those with
    more than ``SMALL_LEVEL_ROWS`` have the facts shuffled to meet them.
    """
    out = facts
    for lv in LEVELS:
        stats = levels[lv.number]
        renamed = stats.select(
            *[F.col(k).alias(f"_l{lv.number}_{k}") for k in lv.keys],
            F.col("avg_price").alias(f"l{lv.number}_price"),
            F.col("avg_quantity").alias(f"l{lv.number}_quantity"))
        renamed = broadcast_if_small(renamed, SMALL_LEVEL_ROWS)
        cond = None
        for k in lv.keys:
            c = out[k] == renamed[f"_l{lv.number}_{k}"]
            cond = c if cond is None else cond & c
        out = out.join(renamed, cond, "left").drop(
            *[f"_l{lv.number}_{k}" for k in lv.keys])
    return out


def cascade(measure: str) -> Column:
    """First non-NULL level value for ``measure`` ('price' or 'quantity')."""
    return F.coalesce(*[F.col(f"l{lv.number}_{measure}") for lv in LEVELS])


def first_level(measure: str) -> Column:
    """Number of the first level with a value for ``measure``, else NULL."""
    expr = None
    for lv in reversed(LEVELS):
        c = F.col(f"l{lv.number}_{measure}")
        expr = F.when(c.isNotNull(), F.lit(lv.number)) if expr is None else \
            F.when(c.isNotNull(), F.lit(lv.number)).otherwise(expr)
    return expr


def has_item() -> Column:
    return F.col("receipt_item_id").isNotNull()


def price_needs_imputing(as_written: bool = False) -> Column:
    bad = F.col("price").isNull() | (F.col("price") > PRICE_LIMIT)
    return bad if as_written else has_item() & bad


def quantity_needs_imputing(as_written: bool = False) -> Column:
    bad = F.col("quantity").isNull() | (F.col("quantity") > QUANTITY_LIMIT)
    return bad if as_written else has_item() & bad


def total_needs_imputing() -> Column:
    return F.col("total_price").isNull() | (F.col("total_price") > PRICE_LIMIT)


def uses_levels() -> Column:
    """Whether any imputed value of a row, or its part in a rebuilt receipt total, may come from a level."""
    return (price_needs_imputing(as_written=True) | quantity_needs_imputing(as_written=True)
            | (F.col("price") >= TRUSTED_ITEM_PRICE))


def attach_used_levels(facts: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """All fact rows, with the levels looked up for those that use them, and NULL for the others,
    which are not shuffled."""
    found = computed_once(attach_levels(facts.where(uses_levels()), levels), "looked-up-rows")
    return found.unionByName(facts.where(~uses_levels()), allowMissingColumns=True)


def imputed_price(as_written: bool = False) -> Column:
    return F.when(price_needs_imputing(as_written), cascade("price")) \
        .otherwise(F.col("price").cast("double"))


def imputed_quantity(as_written: bool = False) -> Column:
    return F.when(quantity_needs_imputing(as_written), cascade("quantity")) \
        .otherwise(F.col("quantity").cast("double"))


def item_total_contribution(as_written: bool = False) -> Column:
    """What a row adds to a rebuilt receipt total: its price when below the
    trusted limit, else its imputed price. Quantity is ignored."""
    value = F.when(F.col("price") < TRUSTED_ITEM_PRICE, F.col("price").cast("double")) \
        .otherwise(cascade("price"))
    return value if as_written else F.when(has_item(), value)


def with_receipt_sums(rows: DataFrame, as_written: bool = False) -> DataFrame:
    """Add ``_item_sum``: per receipt whose total needs imputing, the sum of item
    contributions; NULL for other receipts, whose rows are not shuffled.

    Sums are aggregated per receipt (combined map-side, so a receipt with
    very many lines is never buffered in one task) and joined back on
    ``receipt_id``; adaptive execution can split a hot receipt on the row side.
    """
    sums = (rows.groupBy(F.col("receipt_id").alias("_sum_receipt_id"))
            .agg(F.sum(item_total_contribution(as_written)).alias("_item_sum")))
    summed = rows.where(total_needs_imputing())
    summed = summed.join(sums, summed["receipt_id"].eqNullSafe(sums["_sum_receipt_id"]), "left").drop("_sum_receipt_id")
    return summed.unionByName(rows.where(~total_needs_imputing()), allowMissingColumns=True)


def imputed_total(as_written: bool = False) -> Column:
    total = F.col("total_price")
    if as_written:
        # As-written bounds: exactly 1000 matches neither branch.
        return (F.when(total.isNull() | (total > PRICE_LIMIT), F.col("_item_sum"))
                .when(total < PRICE_LIMIT, total.cast("double")))
    return F.when(total_needs_imputing(), F.col("_item_sum")).otherwise(total.cast("double"))


def total_imputed_flag(as_written: bool = False) -> Column:
    if as_written:
        # As written, only a NULL total is flagged; an outlier is replaced unflagged.
        return F.col("total_price").isNull()
    return total_needs_imputing()
