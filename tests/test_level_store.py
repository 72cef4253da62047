"""Imputation levels fed by deliveries against a full run over all rows."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import level_store as store
from tillroll.operators import imputation as imp
from tillroll.operators import receipts as rc
from tillroll.plans import receipts

from .conftest import sf_dir


def _rows(levels):
    return {n: sorted((tuple(r) for r in table.collect()), key=str) for n, table in levels.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_levels_equal_a_full_run_after_each_delivery(spark, scratch_dir, scale):
    facts = receipts.computed_once(receipts.fact_rows(spark, sf_dir(scale)), "facts")
    parts = [facts.where("receipt_id % 7 > 2"), facts.limit(0), facts.where("receipt_id % 7 = 1"), facts.where("receipt_id % 7 in (0, 2)")]
    for i, part in enumerate(parts):
        assert store.add_delivery(spark, scratch_dir, f"d{i}", part)
        if i != 1:
            so_far = [parts[j] for j in range(i + 1)]
            whole = receipts.reduce(lambda a, b: a.unionByName(b), so_far)
            assert _rows(store.current_levels(spark, scratch_dir)) == _rows(receipts.stored_levels(whole))
    assert not store.add_delivery(spark, scratch_dir, "d2", parts[2])


def test_only_a_category_whose_mode_moves_is_clipped_anew(spark, scratch_dir):
    columns = ["retailer_id", "gender", "education", "state", "retailer_type", "global_product_id", "brand_id", "primary_category_id", "price", "quantity"]
    def facts(*rows):
        return spark.createDataFrame([("r", "F", "e", "s", "t", upc, "b", category, price, 1) for upc, category, price in rows], columns).withColumns(
            {c: F.col(c).cast("decimal(18,4)") for c in ("price", "quantity")})
    store.add_delivery(spark, scratch_dir, "a", facts(("u", "1", 2), ("u", "1", 30), ("v", "2", 5), ("w", "3", 1)))
    store.add_delivery(spark, scratch_dir, "b", facts(("u", "1", 30), ("v2", "2", 5)))
    added = spark.read.parquet(f"{scratch_dir}/pairs").orderBy("run").select("primary_category_id", "global_product_id", "since", "sp").collect()
    assert sorted((r[0], r[1], r[2], float(r[3])) for r in added) == [
        ("1", "u", 1, 4.0), ("1", "u", 2, 62.0), ("2", "v", 1, 5.0), ("2", "v2", 1, 5.0), ("3", "w", 1, 1.0)]


def test_older_stores_with_a_row_per_measure_are_read(spark, scratch_dir):
    facts = receipts.computed_once(receipts.fact_rows(spark, sf_dir("odd")), "facts")
    first, second = facts.where("receipt_id % 3 = 0"), facts.where("receipt_id % 3 > 0")
    store.add_delivery(spark, scratch_dir, "a", first)
    run = store._deliveries(spark, scratch_dir)[0].run
    held = spark.read.parquet(f"{scratch_dir}/histogram").drop("run").cache()
    assert held.count() == held.select("primary_category_id", "retailer_id", "global_product_id", "price", "quantity").distinct().count()
    older = held.select("primary_category_id", "retailer_id", "global_product_id", "n", "bucket", F.expr(
        "inline(array(struct('price' as measure, price as value), struct('quantity' as measure, quantity as value)))"))
    older.write.mode("overwrite").partitionBy("bucket").parquet(f"{scratch_dir}/histogram/run={run}")
    store.add_delivery(spark, scratch_dir, "b", second)
    levels = store.current_levels(spark, scratch_dir)
    assert _rows(levels) == _rows(receipts.stored_levels(facts))
    assert "Aggregate" not in levels[1]._jdf.queryExecution().optimizedPlan().toString()  # its parts are summed once


def test_the_report_looks_values_up_once(spark):
    imputation = receipts.Imputation(spark, sf_dir("sf0.001"))
    plan = receipts.report_rows(imputation)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 4  # the receipts' sums and three category names


def test_only_rows_that_use_levels_are_looked_up(spark):
    imputation = receipts.Imputation(spark, sf_dir("odd"))
    used = imp.uses_levels()
    values = [imp.imputed_price(), imp.imputed_quantity(), imp.item_total_contribution(), imp.imputed_price(True), imp.imputed_quantity(True)]
    every, some = (sorted(map(str, rows.select("receipt_id", "receipt_item_id", *values).collect())) for rows in (imputation.rows, imputation.used))
    assert every == some
    assert 0 < imputation.facts.where(used).count() < imputation.facts.count()
    plan = receipts.impute_price(spark, sf_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join " not in plan  # the other rows stay where they are


def test_lines_are_shuffled_twice_only_for_hot_keys(spark, monkeypatch):
    def facts():
        rows = receipts.fact_rows(spark, sf_dir("odd"))
        return "LeftAnti" in rows._jdf.queryExecution().optimizedPlan().toString(), sorted(map(str, rows.collect()))
    plain, rows = facts()
    monkeypatch.setattr(rc, "HOT_ROWS", -10**9)
    assert (plain, True, rows) == (False, *facts())
