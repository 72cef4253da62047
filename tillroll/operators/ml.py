"""Small supervised learning as Spark jobs: label coding, feature rows, a
seeded split, k-nearest-neighbour votes and one-feature least squares."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.ordering import with_position
from tillroll.operators.sizing import broadcast_if_small
from tillroll.session import ensure_checkpoint_dir

# Split settings used by the model-fitting jobs.
SPLIT_SEED = 7
TEST_SHARE = 0.3


# ---------------------------------------------------------------------------
# Label coding and features


def label_codes(df: DataFrame, label: str, order: str) -> DataFrame:
    """Code labels 0, 1, 2 ... by first appearance (smallest ``order`` value).

    One row per distinct label is numbered with exact distributed positions;
    labels compare exactly (case and spaces matter).
    """
    firsts = df.groupBy(label).agg(F.min(order).alias("_first"))
    numbered = with_position(firsts, "_first", name="_pos")
    return numbered.select(label, (F.col("_pos") - 1).cast("int").alias("label_code"))


def label_encode(df: DataFrame, label: str, order: str, out: str = "label") -> DataFrame:
    codes = broadcast_if_small(label_codes(df, label, order).withColumnRenamed(label, "_lbl"))
    return df.join(codes, df[label] == codes["_lbl"], "left") \
        .drop("_lbl").withColumnRenamed("label_code", out)


def feature_array(cols: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def columns_except_positions(df: DataFrame, ordinals: tuple[int, ...]) -> list[str]:
    drop = {df.columns[i] for i in ordinals}
    return [c for c in df.columns if c not in drop]


def drop_by_position(df: DataFrame, ordinals: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Drop columns by 0-based ordinal, keeping the rest in order."""
    return df.select(*columns_except_positions(df, ordinals))


# ---------------------------------------------------------------------------
# Seeded split


def split_digest(id_col: str, seed: int = SPLIT_SEED) -> Column:
    """MD5 hex digest of '<seed>:<id>' - the same in Spark and other engines."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def train_test_split(df: DataFrame, id_col: str, seed: int = SPLIT_SEED,
                     test_share: float = TEST_SHARE, digits_per_round: int = 3,
                     exact_rank_rows: int = 200_000) -> DataFrame:
    """Add ``is_test``: the ceil(test_share * n) rows with the smallest digest
    (ties by id) are test rows.

    No global sort: digests are counted per leading hex digits; the prefix
    group holding the cut is narrowed round by round until it is small, and
    only that group is ranked. The result does not depend on row order or
    partitioning.
    """
    rows = df.withColumn("_digest", split_digest(id_col, seed))
    return rows.withColumn("is_test", _is_test(rows, id_col, test_share, digits_per_round, exact_rank_rows)).drop("_digest")


def mark_test_rows(df: DataFrame, ids: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``is_test`` to rows that may share ids: what ``train_test_split`` gives their id
    among the different ids, ``ids`` (one column, named as in ``df``). Rows are not shuffled for it."""
    id_col = ids.columns[0]
    cut = _is_test(ids.withColumn("_digest", split_digest(id_col, seed)), id_col)
    return df.withColumn("_digest", split_digest(id_col, seed)).withColumn("is_test", cut).drop("_digest")


def _is_test(rows: DataFrame, id_col: str, test_share: float = TEST_SHARE, digits_per_round: int = 3,
             exact_rank_rows: int = 200_000) -> Column:
    """Whether a row, by its id and ``_digest``, is a test row among ``rows``."""
    n = rows.count()
    remaining = math.ceil(test_share * n - 1e-9)
    prefix = ""
    group_size = n
    while group_size > exact_rank_rows and len(prefix) < 32 and remaining > 0:
        width = min(digits_per_round, 32 - len(prefix))
        part = F.substring("_digest", len(prefix) + 1, width)
        hist = (rows.filter(F.col("_digest").startswith(prefix))
                .groupBy(part.alias("p")).count().collect())
        below = 0
        for r in sorted(hist, key=lambda r: r["p"]):
            if below + r["count"] >= remaining:
                prefix += r["p"]
                remaining -= below
                group_size = r["count"]
                break
            below += r["count"]
    in_group = F.col("_digest").startswith(prefix)
    before = F.substring("_digest", 1, len(prefix)) < F.lit(prefix) if prefix else F.lit(False)
    if remaining <= 0:
        is_test = before
    else:
        group = rows.filter(in_group).select("_digest", F.col(id_col).alias("_id"))
        # The group is small by construction, so one ordered window over it is bounded.
        cut = (group.withColumn("_rn", F.row_number().over(Window.orderBy("_digest", "_id")))
               .filter(F.col("_rn") == remaining).first())
        at_or_before_cut = (F.col("_digest") < F.lit(cut["_digest"])) | (
            (F.col("_digest") == F.lit(cut["_digest"])) & (F.col(id_col) <= F.lit(cut["_id"])))
        is_test = before | (in_group & at_or_before_cut)
    return is_test


# ---------------------------------------------------------------------------
# k nearest neighbours


def collapse_duplicates(train: DataFrame, feature_cols: list[str], id_col: str,
                         keep: int, salts: int = 64) -> DataFrame:
    """Keep at most ``keep`` rows (smallest ids) per identical feature vector.

    Only those can ever be chosen, as ties in distance go to smaller ids. The
    top rows are taken first per (vector, salt) and then per vector, so a
    vector repeated across a large share of rows never lands in one group.
    """
    salted = train.withColumn("_salt", F.pmod(F.hash(F.col(id_col)), F.lit(salts)))
    w1 = Window.partitionBy(*feature_cols, "_salt").orderBy(id_col)
    step1 = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= keep)
    w2 = Window.partitionBy(*feature_cols).orderBy(id_col)
    return step1.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= keep) \
        .drop("_salt", "_r")


#: Rounds of the grid search, after which few test rows are left.
GRID_ROUNDS = 6
#: Cells per measurement in which training rows are summed up for the rows left over.
CELLS_PER_SIDE = 6


def _pairs_through_cells(pending: DataFrame, train: DataFrame, usual: list[list[float]],
                         need: int) -> DataFrame:
    """Test rows beside all training rows that can be among their ``need`` nearest,
    however far away these are.

    Training rows are put in at most ``CELLS_PER_SIDE ** d`` cells, the outer ones open
    to the outside. The cells' sizes and bounds tell, for each test row, a distance
    within which ``need`` rows lie for certain; only cells that begin within it are
    looked into.
    """
    d = len(usual)

    def side(i: int) -> Column:
        low, high = usual[i]
        place = F.floor((F.col(f"t{i}") - low) / (((high - low) or 1.0) / CELLS_PER_SIDE))
        return F.greatest(F.lit(0), F.least(F.lit(CELLS_PER_SIDE - 1), place)).cast("int")

    placed = train.withColumn("cell", F.array(*[side(i) for i in range(d)]))
    cells = placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.min(f"t{i}").alias(f"lo{i}") for i in range(d)],
        *[F.max(f"t{i}").alias(f"hi{i}") for i in range(d)])
    below = [F.col(f"lo{i}") - F.col(f"q{i}") for i in range(d)]
    above = [F.col(f"q{i}") - F.col(f"hi{i}") for i in range(d)]
    begins = sum((F.greatest(lo, hi, F.lit(0.0)) ** 2 for lo, hi in zip(below, above)), F.lit(0.0))
    ends = sum((F.greatest(F.abs(lo), F.abs(hi)) ** 2 for lo, hi in zip(below, above)), F.lit(0.0))
    by_test = Window.partitionBy("test_id")
    so_far = F.sum("_rows").over(by_test.orderBy("_ends").rangeBetween(Window.unboundedPreceding, 0))
    reach = (pending.join(F.broadcast(cells)).withColumns({"_begins": begins, "_ends": ends})
             .withColumn("_so_far", so_far)
             .withColumn("_enough", F.min(F.when(F.col("_so_far") >= need, F.col("_ends"))).over(by_test))
             # a little more, as the squares are rounded
             .where(F.col("_begins") <= F.col("_enough") * (1 + 1e-9)))
    return reach.select("test_id", "cell", *[f"q{i}" for i in range(d)]).join(placed, "cell")


def nearest_neighbours(train: DataFrame, test: DataFrame, feature_cols: list[str],
                       id_col: str, label_col: str, k: int, slack: float = 1.0,
                       growth: float = 1.5) -> DataFrame:
    """For every test row, its ``k`` nearest training rows by Euclidean
    distance, ties broken by smaller id (all rows if fewer than ``k`` exist).

    Search is a grid join with a growing radius ``r``: training rows are
    bucketed into cells of side ``r``, each pending test row probes the 3^d
    cells around its own, which hold every training row within ``r`` of it.
    A test row is settled once it has ``k`` candidates within ``slack * r``:
    with ``slack = 1`` its neighbours are then exact; with ``slack > 1`` the
    k-th chosen distance is at most ``slack`` times the exact one. Pending rows
    go round again with a larger radius. The few that are still open after
    ``GRID_ROUNDS`` lie far out and are matched through summaries of cells (see
    ``_pairs_through_cells``). All pairs are never formed.

    Returns (test id, rank, neighbour id, neighbour label, distance).
    """
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    d = len(feature_cols)
    n_train = train.count()
    need = min(k, n_train)
    schema = (f"test_id {test.schema[id_col].dataType.simpleString()}, rank int, "
              f"train_id {train.schema[id_col].dataType.simpleString()}, "
              f"train_label {train.schema[label_col].dataType.simpleString()}, distance double")
    if need == 0:
        return spark.createDataFrame([], schema)

    tr = collapse_duplicates(
        train.select(id_col, label_col, *[F.col(c).cast("double").alias(c) for c in feature_cols]),
        feature_cols, id_col, need)
    tr = tr.select(F.col(id_col).alias("train_id"), F.col(label_col).alias("train_label"),
                   *[F.col(c).alias(f"t{i}") for i, c in enumerate(feature_cols)])
    tr = tr.checkpoint(eager=True)

    # Quantiles keep a single extreme measurement from widening the first cells.
    usual = train.approxQuantile(feature_cols, [0.02, 0.98], 0.01)
    span = max(high - low for low, high in usual) or 1.0
    # First radius: half the side of a cube expected to hold ~need rows if
    # spread evenly. A smaller start lets rows in dense regions settle with
    # fewer candidates at the price of more rounds for sparse ones.
    r = max(span * (need / n_train) ** (1.0 / d) / 2.0, span * 1e-6)

    pending = test.select(F.col(id_col).alias("test_id"),
                          *[F.col(c).cast("double").alias(f"q{i}") for i, c in enumerate(feature_cols)])
    offsets = F.array(*[F.array(*[F.lit(o) for o in combo])
                        for combo in itertools.product((-1, 0, 1), repeat=d)])
    settled: list[DataFrame] = []
    while True:
        last = len(settled) == GRID_ROUNDS
        if last:
            pairs = _pairs_through_cells(pending, tr, usual, need)
        else:
            cells = tr.select("*", *[F.floor(F.col(f"t{i}") / r).alias(f"c{i}") for i in range(d)])
            probes = pending.select(
                "*", F.explode(offsets).alias("_off")).select(
                "test_id", *[f"q{i}" for i in range(d)],
                *[(F.floor(F.col(f"q{i}") / r) + F.col("_off")[i]).alias(f"c{i}") for i in range(d)])
            pairs = probes.join(cells, [f"c{i}" for i in range(d)])
        dist = F.sqrt(sum(((F.col(f"q{i}") - F.col(f"t{i}")) ** 2 for i in range(d)),
                          F.lit(0.0)))
        pairs = pairs.select("test_id", "train_id", "train_label", dist.alias("distance"))
        if not last:
            pairs = pairs.filter(F.col("distance") <= slack * r)
        by_test = Window.partitionBy("test_id")
        ranked = (pairs.withColumn("_n", F.count(F.lit(1)).over(by_test))
                  .filter(F.col("_n") >= need)
                  .withColumn("rank", F.row_number().over(by_test.orderBy("distance", "train_id")))
                  .filter(F.col("rank") <= need)
                  .select("test_id", "rank", "train_id", "train_label", "distance")
                  .checkpoint(eager=True))
        settled.append(ranked)
        pending = pending.join(ranked.select("test_id").distinct(), "test_id", "left_anti") \
            .checkpoint(eager=True)
        if last or pending.isEmpty():
            break
        r *= growth
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def vote(neighbours: DataFrame, ks: tuple[int, ...]) -> DataFrame:
    """Majority label among the first k neighbours for each k; ties go to the
    smallest label. Also returns the k-th (largest) chosen distance."""
    per_k = neighbours.select(
        "*", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")).filter(F.col("rank") <= F.col("k"))
    counts = per_k.groupBy("test_id", "k", "train_label").agg(
        F.count(F.lit(1)).alias("votes"), F.max("distance").alias("_far"))
    best = counts.groupBy("test_id", "k").agg(
        F.max(F.struct(F.col("votes"), (-F.col("train_label")).alias("neg"))).alias("_b"),
        F.max("_far").alias("kth_distance"))
    return best.select("test_id", F.col("k").cast("int").alias("k"),
                       (-F.col("_b.neg")).cast("int").alias("predicted_label"), "kth_distance")


# ---------------------------------------------------------------------------
# Least squares with one feature


def fit_line(train: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares slope and intercept of y on x (NULL slope when all x are
    equal), with the number of training rows."""
    return train.agg(F.count(F.lit(1)).alias("n_train"),
                     F.regr_slope(F.col(y), F.col(x)).alias("slope"),
                     F.regr_intercept(F.col(y), F.col(x)).alias("intercept"))
