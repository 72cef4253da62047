"""Exact nearest neighbours among rows with many features.

A grid has 3^d cells around each row, too many beyond a few features. Here training rows
are halved at the median of their most varying feature, again and again, into balls of
close rows. A row's distance from the smallest box around a ball is the least distance
it can have from any row in it. With many features, boxes tell far more balls apart than
distances from their centres do.

1. Each test row is compared with the ball nearest to it. The k-th distance found is as
   far as its neighbours can be: its reach.
2. It is then compared with every ball whose box begins within its reach.

Comparisons are made ball by ball, with a bounded number of rows on either side. Within
a ball, the same is done once more with small tiles of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.ml import collapse_duplicates
from tillroll.sinks.catalog import computed_once

#: Training rows in a ball, about, and in a block of a ball that has more.
BALL_ROWS = 30_000
#: Balls at most. With more training rows, balls have several blocks.
MOST_BALLS = 2000
#: Test rows compared with a block at once, about.
TEST_ROWS = 20_000
#: Training rows from which the balls' bounds are taken, per ball and at most.
DRAWN_ROWS, MOST_DRAWN_ROWS = 500, 100_000
#: Rows in a tile, tiles that give a first reach, and test rows that look for tiles together.
TILE_ROWS, FIRST_TILES, TOGETHER = 256, 6, 2048
#: Pairs held before only the nearest are kept.
HELD_PAIRS = 2_000_000
#: Distances are rounded; boxes are looked into from a little further away.
MARGIN = 1 + 1e-9


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of `a` from each row of `b`."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T, strict=True):
        total += (x[:, None] - y[None, :]) ** 2
    return np.sqrt(total)


def _from_boxes(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of each row from each box, 0 inside."""
    total = np.zeros((len(rows), len(low)))
    for x, a, b in zip(rows.T, low.T, high.T, strict=True):
        total += (x[:, None] - np.clip(x[:, None], a, b)) ** 2
    return np.sqrt(total)


def _cuts(drawn: np.ndarray, balls: int) -> list[tuple[int, float]]:
    """Feature and value at which to halve the rows, then each half, and so on, into `balls` parts at most."""
    cuts, parts = [], [drawn]
    while 2 * len(parts) <= balls:
        halves = []
        for part in parts:
            feature, cut = int(part.var(axis=0).argmax()) if len(part) else 0, np.inf
            values = part[:, feature]
            if len(part):
                cut = np.median(values)
                if not (values < cut).any():  # half of the rows have the smallest value
                    cut = values[values > cut].min(initial=np.inf)
            cuts.append((feature, float(cut)))
            halves += [part[values < cut], part[values >= cut]]
        parts = halves
    return cuts


def _in_balls(train: DataFrame, features: list[str], cuts: list[tuple[int, float]]) -> DataFrame:
    """Training rows with the number of their ball."""
    feature, cut = np.array([f for f, _ in cuts], int), np.array([c for _, c in cuts], float)

    def place(frames):
        for frame in frames:
            rows, at = frame[features].to_numpy(float), np.zeros(len(frame), int)
            for _ in range(len(cuts).bit_length()):
                at = 2 * at + 1 + (rows[np.arange(len(rows)), feature[at]] >= cut[at])
            yield frame.assign(ball=(at - len(cuts)).astype(np.int32))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in train.schema)
    return train.mapInPandas(place, f"{schema}, ball int")


def _visits(test: DataFrame, features: list[str], balls: pd.DataFrame, need: int) -> DataFrame:
    """Each test row beside every ball to look into: those that begin within its `reach`,
    or, where that is infinite, the nearest ones that hold enough rows in their first blocks."""
    low, high = (balls[[f"{end}{i}" for i in range(len(features))]].to_numpy(float) for end in ("low", "high"))
    held, numbers = np.minimum(balls.n.to_numpy(), BALL_ROWS // 2), balls.ball.to_numpy()

    def look(frames):
        for frame in frames:
            for begin in range(0, len(frame), TOGETHER):
                part = frame.iloc[begin : begin + TOGETHER]
                away, reach = _from_boxes(part[features].to_numpy(float), low, high), part["reach"].to_numpy()[:, None]
                visited = away <= reach * MARGIN
                if np.isinf(reach).any():
                    nearest = np.argsort(away, axis=1)
                    before = np.cumsum(held[nearest], axis=1) - held[nearest]
                    first = np.zeros(away.shape, bool)
                    np.put_along_axis(first, nearest, before < need, axis=1)
                    visited = np.where(np.isinf(reach), first, visited)
                row, ball = np.nonzero(visited)
                yield part.iloc[row].assign(ball=numbers[ball])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in test.schema)
    return test.mapInPandas(look, f"{schema}, ball int")


def _tiles(rows: np.ndarray) -> list[np.ndarray]:
    """Places of the rows, halved until at most TILE_ROWS close ones are together."""
    tiles, parts = [], [np.arange(len(rows))]
    while parts:
        part = parts.pop()
        if len(part) <= TILE_ROWS:
            tiles.append(part)
            continue
        values = rows[part, rows[part].var(axis=0).argmax()]
        order = np.argpartition(values, len(part) // 2)
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return tiles


def nearest_pairs(tests: np.ndarray, reach: np.ndarray, rows: np.ndarray, ids: np.ndarray, need: int):
    """Up to `need` nearest rows of every test row within its reach: for some test rows at a
    time, places of the test rows, places of their rows and distances, nearest first."""
    tiles = _tiles(rows)
    low, high = (np.array([end(rows[t], axis=0) for t in tiles]) for end in (np.min, np.max))
    # |a - b|^2 = |a|^2 + |b|^2 - 2ab as one product; the squares are taken a little smaller, as it is rounded
    middle = np.median(rows, axis=0)
    squares = lambda x: (x**2).sum(axis=1, keepdims=True) * (1 - 1e-12)
    right = [np.hstack([squares(x), np.ones((len(x), 1)), -2 * x]).T.copy() for x in (rows[t] - middle for t in tiles)]

    def kept(test, row, away):
        order = np.lexsort((ids[row], away, test))
        test, row, away = test[order], row[order], away[order]
        first = np.arange(len(test)) - np.searchsorted(test, test) < need
        return test[first], row[first], away[first]

    for begin in range(0, len(tests), TOGETHER):
        own, within = tests[begin : begin + TOGETHER], reach[begin : begin + TOGETHER] * MARGIN
        left = np.hstack([np.ones((len(own), 1)), squares(own - middle), own - middle])
        away = _from_boxes(own, low, high)
        if np.isinf(within).any() and len(tiles) > FIRST_TILES:
            nearest = np.argpartition(away, FIRST_TILES, axis=1)[:, :FIRST_TILES]
            found = np.full((len(own), FIRST_TILES, TILE_ROWS), np.inf)
            for t in np.unique(nearest):
                test, place = np.nonzero(nearest == t)
                found[test, place, : len(tiles[t])] = distances(own[test], rows[tiles[t]])
            if need <= FIRST_TILES * TILE_ROWS:
                within = np.minimum(within, np.partition(found.reshape(len(own), -1), need - 1, axis=1)[:, need - 1] * MARGIN)
        held, n = [], 0
        for t in np.argsort(away.min(axis=0)):
            test = np.flatnonzero(away[:, t] <= within)
            if not len(test):
                continue
            a, b = np.divmod(np.flatnonzero(left[test] @ right[t] <= within[test, None] ** 2), len(tiles[t]))
            test, row = test[a], tiles[t][b]
            exact = np.sqrt(sum((own[test, i] - rows[row, i]) ** 2 for i in range(rows.shape[1])))
            close = exact <= within[test]
            held.append((test[close], row[close], exact[close]))
            n += len(held[-1][0])
            if n > HELD_PAIRS:
                held = [kept(*map(np.concatenate, zip(*held, strict=True)))]
                test, _, exact = held[0]
                n, full = len(test), np.bincount(test, minlength=len(own)) == need
                farthest = np.zeros(len(own))
                np.maximum.at(farthest, test, exact)
                within = np.where(full, np.minimum(within, farthest * MARGIN), within)
        if held:
            test, row, exact = kept(*map(np.concatenate, zip(*held, strict=True)))
            yield test + begin, row, exact


def _compared(visits: DataFrame, blocks: DataFrame, compare, result: str) -> DataFrame:
    """What `compare` makes of the test rows that visit a ball and the rows of each of its blocks."""
    visits = computed_once(visits, "visits")
    # at most MOST_BALLS rows; a ball with many visitors has its blocks sent to several tasks
    parts = visits.groupBy("ball").agg(F.ceil(F.count(F.lit(1)) / TEST_ROWS).cast("int").alias("parts"))
    numbers = blocks.select("ball", F.col("block").alias("block")).distinct()
    tests = (visits.join(F.broadcast(parts), "ball").withColumn("part", F.pmod(F.xxhash64("test_id"), F.col("parts")).cast("int"))
             .join(F.broadcast(numbers), "ball").drop("parts"))
    rows = blocks.join(F.broadcast(parts), "ball").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("parts")
    keys = ["ball", "block", "part"]
    return tests.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(compare, result)


def nearest_by_many_features(train: DataFrame, test: DataFrame, features: list[str], id_column: str,
                             value_column: str, k: int) -> DataFrame:
    """The `k` nearest training rows of every test row (all, if there are fewer), by
    Euclidean distance over `features`; equal distances go by smaller id.

    Ids tell rows apart. Rows that lack a feature have no distance and are left out on
    either side. Returns test_id, rank (from 1), train_id, train_value and distance.
    """
    spark = train.sparkSession
    kind = train.schema[id_column].dataType.simpleString()
    result = f"test_id {kind}, train_id {kind}, train_value double, distance double"
    # without features, all rows are alike
    numbers = [F.col(c).cast("double").alias(c) for c in features] or [F.lit(0.0).alias("_alike")]
    known = train.select(F.col(id_column).alias("train_id"), F.col(value_column).cast("double").alias("train_value"), *numbers)
    open_rows = test.select(F.col(id_column).alias("test_id"), *numbers)
    features = features or ["_alike"]
    known = computed_once(collapse_duplicates(known.dropna(subset=features), features, "train_id", k), "training-rows")
    open_rows = open_rows.dropna(subset=features)
    n = known.count()
    if not n:
        return spark.createDataFrame([], result).withColumn("rank", F.lit(1))
    need = min(k, n)

    wanted = min(MOST_BALLS, 2 * -(-n // BALL_ROWS) - 1)
    drawn = known.orderBy(F.xxhash64("train_id"), "train_id").limit(min(MOST_DRAWN_ROWS, DRAWN_ROWS * wanted)) if wanted > 1 else known.limit(0)
    cuts = _cuts(drawn.select(*features).toPandas().to_numpy(float).reshape(-1, len(features)), wanted)
    placed = computed_once(_in_balls(known, features, cuts), "balls")
    balls = placed.groupBy("ball").agg(F.count(F.lit(1)).alias("n"), *(
        end(c).alias(f"{name}{i}") for i, c in enumerate(features) for name, end in (("low", F.min), ("high", F.max))))
    blocks = placed.join(F.broadcast(balls.select("ball", F.ceil(F.col("n") / BALL_ROWS).alias("_blocks"))), "ball").withColumn(
        "block", F.pmod(F.xxhash64("train_id"), F.col("_blocks")).cast("int")).drop("_blocks")
    balls = balls.toPandas()

    def pairs(tests: pd.DataFrame, rows: pd.DataFrame):
        if len(tests) and len(rows):
            yield from nearest_pairs(tests[features].to_numpy(float), tests["reach"].to_numpy(float),
                                     rows[features].to_numpy(float), rows["train_id"].to_numpy(), need)

    def farthest(tests: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"test": test, "away": away}).groupby("test")["away"].agg(["size", "max"]) for test, _, away in pairs(tests, rows)]
        found = pd.concat(found) if found else pd.DataFrame({"size": [], "max": []}, index=pd.Index([], dtype=int))
        return pd.DataFrame({"test_id": tests["test_id"].to_numpy()[found.index], "n": found["size"].to_numpy(), "away": found["max"].to_numpy()})

    def nearest(tests: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        test, row, away = map(np.concatenate, zip((np.empty(0, int), np.empty(0, int), np.empty(0)), *pairs(tests, rows), strict=True))
        return pd.DataFrame({"test_id": tests["test_id"].to_numpy()[test], "train_id": rows["train_id"].to_numpy()[row],
                             "train_value": rows["train_value"].to_numpy()[row], "distance": away})

    first = _visits(open_rows.withColumn("reach", F.lit(float("inf"))), features, balls, need)
    found = _compared(first, blocks.where("block = 0"), farthest, f"test_id {kind}, n long, away double")
    # one ball with enough rows tells the reach, or else all balls looked into
    reach = found.groupBy("test_id").agg(F.coalesce(F.min(F.when(F.col("n") >= need, F.col("away"))),
                                                    F.when(F.sum("n") >= need, F.max("away"))).alias("reach"))
    # without enough rows so far, any row may be a neighbour
    widest = F.lit(float(np.finfo(float).max) / 4)
    within = open_rows.join(reach, "test_id", "left").withColumn("reach", F.coalesce("reach", widest))
    found = _compared(_visits(within, features, balls, need), blocks, nearest, result)
    rank = F.row_number().over(Window.partitionBy("test_id").orderBy("distance", "train_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= need)
