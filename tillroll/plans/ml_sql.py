"""Reference SQL (DuckDB dialect) for the model-fitting jobs. The k-nearest
neighbour statement is a brute-force search over all test x training pairs,
which is fine for checking small tables."""

_CODES = """
firsts AS (SELECT period, min(sample_no) AS first_no FROM cranial_samples GROUP BY period),
codes AS (SELECT period, CAST(row_number() OVER (ORDER BY first_no) - 1 AS INTEGER) AS label
          FROM firsts)"""


def _split(table: str, id_col: str) -> str:
    return f"""
split AS (
  SELECT *, rn <= (3 * n + 9) // 10 AS is_test FROM (
    SELECT *, row_number() OVER (ORDER BY md5('7:' || CAST({id_col} AS VARCHAR)), {id_col}) AS rn,
           count(*) OVER () AS n
    FROM {table}))"""


LABEL_ENCODE_SQL = f"""WITH {_CODES}
SELECT s.sample_no, s.period, c.label FROM cranial_samples s JOIN codes c USING (period)"""

FEATURE_MATRIX_SQL = """
SELECT sample_no, [CAST(width_mm AS DOUBLE), CAST(height_mm AS DOUBLE),
                   CAST(length_mm AS DOUBLE), CAST(nasal_mm AS DOUBLE)] AS features
FROM cranial_samples"""

DROP_BY_POSITION_SQL = "SELECT width_mm, height_mm, length_mm, nasal_mm FROM cranial_samples"

TRAIN_TEST_SPLIT_SQL = f"""WITH {_split('cranial_samples', 'sample_no')}
SELECT sample_no, is_test FROM split"""

_PATIENT_SPLIT = _split("patient_progress", "patient_no")

LINREG_FIT_SQL = f"""WITH {_PATIENT_SPLIT}
SELECT count(*) AS n_train, regr_slope(progression, bmi) AS slope,
       regr_intercept(progression, bmi) AS intercept
FROM split WHERE NOT is_test"""

LINREG_PREDICT_SQL = f"""WITH {_PATIENT_SPLIT},
coef AS (SELECT regr_slope(progression, bmi) AS slope, regr_intercept(progression, bmi) AS icpt
         FROM split WHERE NOT is_test)
SELECT patient_no, bmi, progression, icpt + slope * bmi AS predicted
FROM split, coef WHERE is_test"""


def _knn(with_distance: bool) -> str:
    extra = ", kth_distance" if with_distance else ""
    return f"""WITH {_CODES}, {_split('cranial_samples', 'sample_no')},
rows AS (SELECT s.*, c.label FROM split s JOIN codes c USING (period)),
pairs AS (
  SELECT te.sample_no AS test_id, te.label AS actual_label, tr.sample_no AS train_id,
         tr.label AS train_label,
         sqrt(power(CAST(te.width_mm AS DOUBLE) - tr.width_mm, 2)
            + power(CAST(te.height_mm AS DOUBLE) - tr.height_mm, 2)
            + power(CAST(te.length_mm AS DOUBLE) - tr.length_mm, 2)
            + power(CAST(te.nasal_mm AS DOUBLE) - tr.nasal_mm, 2)) AS distance
  FROM rows te CROSS JOIN rows tr WHERE te.is_test AND NOT tr.is_test),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY distance, train_id) AS rn
  FROM pairs),
ks AS (SELECT unnest([1, 23, 90]) AS k),
chosen AS (SELECT r.*, ks.k FROM ranked r JOIN ks ON r.rn <= ks.k),
votes AS (
  SELECT test_id, k, any_value(actual_label) AS actual_label, train_label, count(*) AS c
  FROM chosen GROUP BY test_id, k, train_label),
far AS (SELECT test_id, k, max(distance) AS kth_distance FROM chosen GROUP BY test_id, k),
best AS (
  SELECT test_id, k, any_value(actual_label) AS actual_label,
         min(train_label) FILTER (WHERE c = top) AS predicted_label
  FROM (SELECT *, max(c) OVER (PARTITION BY test_id, k) AS top FROM votes)
  GROUP BY test_id, k)
SELECT b.test_id AS sample_no, CAST(b.k AS INTEGER) AS k, b.actual_label,
       CAST(b.predicted_label AS INTEGER) AS predicted_label{extra}
FROM best b JOIN far USING (test_id, k)"""


KNN_CLASSIFY_SQL = _knn(with_distance=False)
EXACT_KNN_WITH_DISTANCE_SQL = _knn(with_distance=True)

_BASELINE_VALUES = ["age", "sex", "bmi", "bp", "s1", "s2", "s3", "s4", "s5", "s6"]
_SPREADS = ", ".join(f"nullif(stddev_pop({c}), 0) AS {c}" for c in _BASELINE_VALUES)
_SQUARES = " + ".join(f"coalesce(power(te.{c} / sd.{c} - tr.{c} / sd.{c}, 2), 0)" for c in _BASELINE_VALUES)

PROGRESSION_NEIGHBOURS_SQL = f"""WITH {_PATIENT_SPLIT},
sd AS (SELECT {_SPREADS} FROM split WHERE NOT is_test),
pairs AS (
  SELECT te.patient_no, tr.patient_no AS train_no, te.progression AS actual, tr.progression, sqrt({_SQUARES}) AS distance
  FROM split te, split tr, sd WHERE te.is_test AND NOT tr.is_test),
ranked AS (SELECT *, row_number() OVER (PARTITION BY patient_no ORDER BY distance, train_no) AS rn FROM pairs)
SELECT patient_no, CAST(k AS INTEGER) AS k, any_value(actual) AS actual, avg(progression) AS predicted, max(distance) AS kth_distance
FROM ranked JOIN (SELECT unnest([1, 23, 90]) AS k) ON rn <= k GROUP BY patient_no, k"""
