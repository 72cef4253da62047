"""Model-fitting jobs over the measurement tables.

* ``cranial_samples``: classify the period of a sample from four skull
  measurements by a k-nearest-neighbour vote.
* ``patient_progress``: fit disease progression on body-mass index.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import ml
from tillroll.operators.neighbours import nearest_by_many_features
from tillroll.sources.tables import read_table

SAMPLE_ID = "sample_no"
SAMPLE_LABEL = "period"
NEIGHBOUR_COUNTS = (1, 23, 90)
PATIENT_ID = "patient_no"
BASELINE_VALUES = ["age", "sex", "bmi", "bp", "s1", "s2", "s3", "s4", "s5", "s6"]


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cranial_samples")


def _feature_cols(samples: DataFrame) -> list[str]:
    # The first two columns are the id and the label; the rest are features.
    return ml.columns_except_positions(samples, (0, 1))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _samples(spark, data_dir)
    return ml.label_encode(s, SAMPLE_LABEL, SAMPLE_ID).select(SAMPLE_ID, SAMPLE_LABEL, "label")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _samples(spark, data_dir)
    return s.select(SAMPLE_ID, ml.feature_array(_feature_cols(s)).alias("features"))


def drop_by_position(spark: SparkSession, data_dir: str,
                     ordinals: tuple[int, ...] = (0, 1)) -> DataFrame:
    return ml.drop_by_position(_samples(spark, data_dir), ordinals)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _samples(spark, data_dir).select(SAMPLE_ID)
    return ml.train_test_split(s, SAMPLE_ID).select(SAMPLE_ID, "is_test")


def _knn(spark: SparkSession, data_dir: str, slack: float) -> DataFrame:
    s = _samples(spark, data_dir)
    feats = _feature_cols(s)
    coded = ml.label_encode(s, SAMPLE_LABEL, SAMPLE_ID)
    split = ml.train_test_split(coded, SAMPLE_ID)
    train = split.filter(~F.col("is_test"))
    test = split.filter(F.col("is_test"))
    neighbours = ml.nearest_neighbours(train, test, feats, SAMPLE_ID, "label",
                                       max(NEIGHBOUR_COUNTS), slack=slack)
    votes = ml.vote(neighbours, NEIGHBOUR_COUNTS)
    actual = test.select(F.col(SAMPLE_ID).alias("test_id"), F.col("label").alias("actual_label"))
    return votes.join(actual, "test_id").select(
        F.col("test_id").alias(SAMPLE_ID), "k", "actual_label", "predicted_label", "kth_distance")


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact k-nearest-neighbour vote for k = 1, 23 and 90 on the test rows."""
    return _knn(spark, data_dir, slack=1.0).drop("kth_distance")


def knn_classify_approx(spark: SparkSession, data_dir: str, slack: float = 1.1) -> DataFrame:
    """The same vote with neighbour search allowed ``slack`` times the exact
    k-th distance, which settles rows in fewer search rounds."""
    return _knn(spark, data_dir, slack=slack)


def _patients(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_table(spark, data_dir, "patient_progress").select(PATIENT_ID, "bmi", "progression")
    return ml.train_test_split(p, PATIENT_ID)


def linreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _patients(spark, data_dir)
    return ml.fit_line(split.filter(~F.col("is_test")), "bmi", "progression")


def linreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training patients, predict the held-out ones. The two
    coefficients are read back as numbers and applied as literals."""
    split = _patients(spark, data_dir)
    coef = ml.fit_line(split.filter(~F.col("is_test")), "bmi", "progression").first()
    slope = F.lit(coef["slope"]).cast("double")
    intercept = F.lit(coef["intercept"]).cast("double")
    return split.filter(F.col("is_test")).select(
        PATIENT_ID, "bmi", "progression", (intercept + slope * F.col("bmi")).alias("predicted"))


def progression_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors on held-out patients of three predictions of progression: the mean of the
    training patients, the line on body-mass index, and least squares on all baseline
    values (patients lacking one of them are left out of that model)."""
    split = ml.train_test_split(read_table(spark, data_dir, "patient_progress"), PATIENT_ID)
    rows = VectorAssembler(inputCols=BASELINE_VALUES, outputCol="features", handleInvalid="keep").transform(
        split.withColumns({c: F.col(c).cast("double") for c in [*BASELINE_VALUES, "progression"]}))
    complete = F.forall(F.array(*BASELINE_VALUES, "progression"), lambda v: v.isNotNull())
    train, test = rows.where(~F.col("is_test")), rows.where("is_test")
    line = ml.fit_line(train, "bmi", "progression").first()
    mean = train.agg(F.avg("progression")).first()[0]
    model = LinearRegression(labelCol="progression", predictionCol="all", solver="normal").fit(train.where(complete))
    guessed = model.transform(test).withColumns({
        "mean": F.lit(mean).cast("double"),
        "bmi": F.lit(line["intercept"]).cast("double") + F.lit(line["slope"]).cast("double") * F.col("bmi"),
        "all": F.when(complete, F.col("all"))})
    errors = guessed.select("progression", F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), (F.col(m) - F.col("progression")).alias("error"))
        for m in ("mean", "bmi", "all")])))
    squares = F.sum(F.col("error") * F.col("error"))
    spread = F.var_pop("progression") * F.count("progression")
    return errors.groupBy("model").agg(
        F.lit(line["n_train"]).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.sqrt(squares / F.count("error")).alias("rmse"),
        (1 - squares / F.nullif(spread, F.lit(0.0))).alias("r2"))


def _fold(id_column: str, seed: int, folds: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")).cast("binary"))
    return (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long") % folds).cast("int")


def baseline_feature_search(spark: SparkSession, data_dir: str, seed: int = 7, folds: int = 10) -> DataFrame:
    """Cross-validated error of progression by least squares, on every combination of baseline values.

    One pass over the patients sums all products of two columns per fold. A fit leaves a fold
    out by subtracting its sums, and its error on that fold follows from them too, so no
    combination reads the patients again. Where some fit has no single solution, the
    errors are NULL."""
    columns = [*BASELINE_VALUES, "progression"]
    patients = read_table(spark, data_dir, "patient_progress").select(_fold(PATIENT_ID, seed, folds).alias("fold"), *(
        F.col(c).cast("double").alias(c) for c in columns))
    about = patients.agg(*(f(c).alias(f"{c}_{f.__name__}") for c in columns for f in (F.avg, F.stddev_pop))).first()
    # columns near 0 and of like size keep the sums exact enough
    scaled = [F.lit(1.0)] + [(F.col(c) - F.lit(about[f"{c}_avg"])) / F.lit(about[f"{c}_stddev_pop"] or 1.0) for c in columns]
    cells = [(i, j) for i in range(len(scaled)) for j in range(i + 1)]
    sums = patients.groupBy("fold").agg(*(F.sum(scaled[i] * scaled[j]).alias(f"m{i}_{j}") for i, j in cells)).drop("fold").toPandas()
    moments = np.zeros((len(sums), len(scaled), len(scaled)))
    for i, j in cells:
        moments[:, i, j] = moments[:, j, i] = sums[f"m{i}_{j}"]
    whole, rows, unit = moments.sum(axis=0), [], about["progression_stddev_pop"] or 0.0
    for size in range(1, len(BASELINE_VALUES) + 1):
        for chosen in itertools.combinations(range(len(BASELINE_VALUES)), size):
            own, error = np.array([0, *(i + 1 for i in chosen)]), 0.0
            for left_out in moments:
                rest = whole - left_out
                known = rest[np.ix_(own, own)]
                if np.linalg.matrix_rank(known, hermitian=True) < len(own):
                    error = None
                    break
                weights = np.append(np.linalg.solve(known, rest[own, -1]), -1.0)
                both = np.append(own, len(scaled) - 1)
                error += weights @ left_out[np.ix_(both, both)] @ weights
            rmse = None if error is None else float(np.sqrt(max(error, 0.0) / whole[0, 0]) * unit)
            r2 = None if error is None or not unit else float(1 - error / whole[-1, -1])
            rows.append((",".join(BASELINE_VALUES[i] for i in chosen), size, rmse, r2))
    return spark.createDataFrame(rows if len(sums) else [], "features string, n_features int, rmse double, r2 double")


def progression_neighbours(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = NEIGHBOUR_COUNTS) -> DataFrame:
    """Progression of held-out patients as the mean of the k most similar training patients.

    All baseline values count alike: each is divided by its standard deviation over the
    training patients, and one that never varies there is left out. A patient lacking a
    value, or without any training patients, gets no prediction."""
    split = ml.train_test_split(read_table(spark, data_dir, "patient_progress"), PATIENT_ID)
    train, test = split.where(~F.col("is_test")), split.where("is_test")
    spread = train.agg(*(F.stddev_pop(F.col(c).cast("double")).alias(c) for c in BASELINE_VALUES)).first()
    used = [c for c in BASELINE_VALUES if spread[c]]
    scaled = {c: F.col(c).cast("double") / F.lit(spread[c]) for c in used}
    found = nearest_by_many_features(train.withColumns(scaled), test.withColumns(scaled), used, PATIENT_ID, "progression", max(ks))
    each_k = F.explode(F.array(*map(F.lit, ks))).alias("k")
    guessed = found.select("*", each_k).where("rank <= k").groupBy(F.col("test_id").alias(PATIENT_ID), "k").agg(
        F.avg("train_value").alias("predicted"), F.max("distance").alias("kth_distance"))
    return test.select(PATIENT_ID, F.col("progression").cast("double").alias("actual"), each_k).join(
        guessed, [PATIENT_ID, "k"], "left").select(PATIENT_ID, "k", "actual", "predicted", "kth_distance")
