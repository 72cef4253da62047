"""Model-fitting jobs against reference SQL (brute force for neighbours) and
small hand-made cases."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import ml
from tillroll.operators import neighbours
from tillroll.plans import ml as jobs
from tillroll.plans import ml_sql as sql

from .compare import assert_same_rows, duck
from .conftest import sf_dir

CASES = [
    ("label_encode", sql.LABEL_ENCODE_SQL),
    ("feature_matrix", sql.FEATURE_MATRIX_SQL),
    ("drop_by_position", sql.DROP_BY_POSITION_SQL),
    ("train_test_split", sql.TRAIN_TEST_SPLIT_SQL),
    ("linreg_fit", sql.LINREG_FIT_SQL),
    ("linreg_predict", sql.LINREG_PREDICT_SQL),
    ("knn_classify", sql.KNN_CLASSIFY_SQL),
    ("progression_neighbours", sql.PROGRESSION_NEIGHBOURS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query):
    d = sf_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, d), d, query)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approximate_neighbours_within_bound(spark, scale):
    d = sf_dir(scale)
    cols, exact = duck(d, sql.EXACT_KNN_WITH_DISTANCE_SQL)
    exact_far = {(r[0], r[1]): r[4] for r in exact}
    got = jobs.knn_classify_approx(spark, d).collect()
    assert len(got) == len(exact_far)
    for r in got:
        e = exact_far[(r["sample_no"], r["k"])]
        assert r["kth_distance"] >= e - 1e-9
        assert r["kth_distance"] <= 1.1 * e + 1e-9


def test_label_codes_follow_first_appearance(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, "c")], "id long, lbl string")
    out = ml.label_encode(df, "lbl", "id").orderBy("id").collect()
    assert [r["label"] for r in out] == [0, 1, 0, 2]


def test_label_codes_ignore_row_order(spark):
    df = spark.createDataFrame([(4, "c"), (3, "b"), (1, "b"), (2, "a")], "id long, lbl string")
    out = ml.label_encode(df.repartition(3), "lbl", "id").orderBy("id").collect()
    assert [r["label"] for r in out] == [0, 1, 0, 2]


@pytest.mark.parametrize("n,expected", [(150, 45), (442, 133), (500, 150), (7, 3), (1, 1), (0, 0)])
def test_split_sizes(spark, n, expected):
    df = spark.range(n).withColumnRenamed("id", "k")
    out = ml.train_test_split(df, "k")
    assert out.filter("is_test").count() == expected
    assert out.count() == n


def test_split_narrows_large_groups_exactly(spark):
    # A tiny group limit forces several narrowing rounds; the answer must not change.
    df = spark.range(3000).withColumnRenamed("id", "k")
    a = {r["k"] for r in ml.train_test_split(df, "k").filter("is_test").collect()}
    b = {r["k"] for r in ml.train_test_split(df.repartition(7), "k", exact_rank_rows=5,
                                             digits_per_round=1).filter("is_test").collect()}
    assert a == b and len(a) == 900


def test_neighbour_ties(spark):
    train = spark.createDataFrame([(1, 0, 0.0), (2, 1, 2.0), (3, 1, 3.0)], "id long, lbl int, x double")
    test = spark.createDataFrame([(10, 9, 1.0)], "id long, lbl int, x double")
    nb = ml.nearest_neighbours(train, test, ["x"], "id", "lbl", 3)
    votes = {r["k"]: r["predicted_label"] for r in ml.vote(nb, (1, 2, 3)).collect()}
    assert votes == {1: 0, 2: 0, 3: 1}


def test_neighbours_with_many_identical_rows(spark):
    # One repeated vector holds most training rows; only the smallest ids count.
    rows = [(i, 1, 5.0) for i in range(1, 400)] + [(1000, 0, 9.0)]
    train = spark.createDataFrame(rows, "id long, lbl int, x double")
    test = spark.createDataFrame([(5000, 0, 8.0)], "id long, lbl int, x double")
    nb = ml.nearest_neighbours(train, test, ["x"], "id", "lbl", 3).orderBy("rank").collect()
    assert [r["train_id"] for r in nb] == [1000, 1, 2]


def test_fewer_training_rows_than_k(spark):
    train = spark.createDataFrame([(1, 0, 0.0), (2, 1, 5.0)], "id long, lbl int, x double")
    test = spark.createDataFrame([(9, 0, 1.0)], "id long, lbl int, x double")
    nb = ml.nearest_neighbours(train, test, ["x"], "id", "lbl", 90).collect()
    assert sorted(r["train_id"] for r in nb) == [1, 2]


def test_line_fit(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 3.0), (2.0, 5.0)], "x double, y double")
    r = ml.fit_line(df, "x", "y").first()
    assert r["n_train"] == 3 and math.isclose(r["slope"], 2) and math.isclose(r["intercept"], 1)
    same_x = spark.createDataFrame([(1.0, 1.0), (1.0, 3.0)], "x double, y double")
    assert ml.fit_line(same_x, "x", "y").first()["slope"] is None


def test_far_and_extreme_rows_find_their_neighbours(spark):
    rng = np.random.default_rng(5)
    usual = rng.normal(size=(400, 2)).round(2)
    train = np.vstack([usual, [[1e6, -1e6], [0.0, 5e4]]])
    test = np.vstack([rng.normal(size=(40, 2)), [[900.0, 0.0], [-3e5, 2e5], [1e6, -1e6], [30.0, -40.0]]])
    frames = [spark.createDataFrame([(i, i % 3, *map(float, row)) for i, row in enumerate(rows)],
                                    "id long, label int, x double, y double") for rows in (train, test)]
    got = {}
    for r in ml.nearest_neighbours(*frames, ["x", "y"], "id", "label", 7).collect():
        got.setdefault(r.test_id, {})[r.rank] = r.train_id
    for i, row in enumerate(test):
        distance = np.sqrt(((train - row) ** 2).sum(axis=1))
        nearest = np.lexsort((np.arange(len(train)), distance))[:7]
        assert [got[i][rank] for rank in range(1, 8)] == nearest.tolist()


@pytest.mark.parametrize("ball_rows,test_rows", [(1000, 2000), (40, 7)])
def test_neighbours_by_ten_features(spark, monkeypatch, ball_rows, test_rows):
    # Small balls and few pivots: most balls have several blocks, and some are never looked into.
    monkeypatch.setattr(neighbours, "BALL_ROWS", ball_rows)
    monkeypatch.setattr(neighbours, "MOST_BALLS", 12)
    monkeypatch.setattr(neighbours, "TEST_ROWS", test_rows)
    rng = np.random.default_rng(11)
    train = np.vstack([rng.normal(size=(700, 10)), rng.normal(9, 0.1, size=(300, 10)), np.ones((60, 10)), [[1e7] * 10]])
    test = np.vstack([rng.normal(size=(30, 10)), rng.normal(9, 0.1, size=(20, 10)), np.ones((1, 10)), [[-1e7] * 10]])
    names = [f"x{i}" for i in range(10)]
    frames = [spark.createDataFrame([(i, float(i % 7), *map(float, row)) for i, row in enumerate(rows)],
                                    f"id long, y double, {', '.join(f'{c} double' for c in names)}") for rows in (train, test)]
    got = {}
    for r in neighbours.nearest_by_many_features(*frames, names, "id", "y", 25).collect():
        assert r.train_value == r.train_id % 7
        got.setdefault(r.test_id, {})[r.rank] = r.train_id
    assert len(got) == len(test)
    for i, row in enumerate(test):
        nearest = np.lexsort((np.arange(len(train)), neighbours.distances(row[None, :], train)[0]))[:25]
        assert [got[i][rank] for rank in range(1, 26)] == nearest.tolist()


def test_most_rows_are_never_compared():
    rng = np.random.default_rng(5)
    train, test = rng.normal(size=(60_000, 10)), rng.normal(size=(40, 10))
    reach = np.sort(neighbours.distances(test, train), axis=1)[:, 19]
    tiles = neighbours._tiles(train)
    low, high = (np.array([end(train[t], axis=0) for t in tiles]) for end in (np.min, np.max))
    visited = neighbours._from_boxes(test, low, high) <= reach[:, None]
    assert visited.mean() < 0.5
    for of, row, away in neighbours.nearest_pairs(test, np.full(len(test), np.inf), train, np.arange(len(train)), 20):
        assert np.bincount(of).tolist() == [20] * len(test)
        assert np.allclose(away[19::20], reach)


def test_neighbours_without_rows_or_features(spark):
    rows = spark.createDataFrame([(1, 2.0, 5.0), (2, 4.0, 5.0), (3, 6.0, None)], "id long, y double, x double")
    find = lambda train, test, names: sorted(
        (r.test_id, r.rank, r.train_id) for r in neighbours.nearest_by_many_features(train, test, names, "id", "y", 2).collect())
    assert find(rows.limit(0), rows, ["x"]) == find(rows, rows.limit(0), ["x"]) == []
    assert find(rows, rows, ["x"]) == [(1, 1, 1), (1, 2, 2), (2, 1, 1), (2, 2, 2)]
    assert find(rows, rows.where("id = 1"), []) == [(1, 1, 1), (1, 2, 2)]
