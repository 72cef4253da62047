"""Physical-plan shape of the main jobs: pruned scans, map-side combining,
no windows over fact rows, a distributed top-n."""

import pytest

from tillroll.operators.imputation import LEVELS, attach_levels, mean_level_stats
from tillroll.operators.ml import mark_test_rows, train_test_split
from tillroll.plans import landing, receipts

from .conftest import sf_dir


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_question_scan_reads_two_columns(spark, capsys):
    plan = plan_of(receipts.max_total_per_customer(spark, sf_dir("sf0.001")), capsys)
    assert "ReadSchema: struct<customer_id:bigint,total_price:string>" in plan
    assert "partial_max" in plan


def test_head_rows_is_a_top_n(spark, capsys):
    plan = plan_of(receipts.head_rows(spark, sf_dir("sf0.001")), capsys)
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", ["hierarchical_clipped_mean", "category_mode",
                                 "impute_receipt_total", "receipt_window_sum"])
def test_no_window_over_fact_rows(spark, capsys, job):
    plan = plan_of(getattr(receipts, job)(spark, sf_dir("sf0.001")), capsys)
    assert "Window " not in plan and "Window(" not in plan
    assert "HashAggregate" in plan


def test_levels_share_one_grouping_sets_pass(spark, capsys):
    imputation = receipts.Imputation(spark, sf_dir("sf0.001"))
    plan = plan_of(mean_level_stats(imputation.facts), capsys)
    assert plan.count(") Expand") == 1
    assert "Window" not in plan and "HashAggregate" in plan


def test_lookup_reads_stored_facts_and_levels(spark, capsys):
    plan = plan_of(receipts.multi_key_lookup(spark, sf_dir("sf0.001")), capsys)
    assert "Expand" not in plan and "Window" not in plan
    assert "receiptitemdetails" not in plan and "receiptitems" not in plan
    scans = [line for line in plan.splitlines() if line.startswith("Location:")]
    assert len(scans) == 8  # the facts and seven levels


@pytest.mark.parametrize("job", ["route_files", "table_name_from_file"])
def test_file_names_are_classed_without_reading_contents(spark, capsys, job):
    plan = plan_of(getattr(landing, job)(spark, sf_dir("sf0.001")), capsys)
    assert "file_name:string" in plan and "content:string" not in plan


def test_csv_parsing_stays_in_the_jvm(spark, capsys):
    plan = plan_of(landing.csv_scan_strings(spark, sf_dir("sf0.001")), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "regexp_extract_all" in plan


def test_small_levels_leave_the_facts_where_they_are(spark, capsys):
    facts = spark.createDataFrame([("r", "u", "b", "c", "F", "mass", "BA", "TX")], ", ".join(
        f"{k} string" for k in ("retailer_id", "global_product_id", "brand_id", "primary_category_id", "gender", "retailer_type", "education", "state")))
    levels = {lv.number: facts.select(*lv.keys).distinct().selectExpr("*", "1D as avg_price", "2D as avg_quantity") for lv in LEVELS}
    plan = plan_of(attach_levels(facts, levels), capsys)
    assert plan.count(") BroadcastHashJoin") == 7 and "SortMergeJoin" not in plan


def test_rows_sharing_ids_are_split_like_their_ids(spark):
    ids = spark.range(50).toDF("n")
    wanted = {r.n for r in train_test_split(ids, "n").where("is_test").collect()}
    marked = mark_test_rows(ids.union(ids), ids).where("is_test").collect()
    assert len(marked) == 30 and {r.n for r in marked} == wanted
