"""Jobs over the QoS log: typed scan, cleaning, validation, encoding, splits, kNN scoring.

Each job takes ``(spark, tables_dir)`` and returns its result DataFrame. The
``*_SQL`` constants state the same results in plain SQL over the tables
registered as views; the tests compare both.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.text import (
    bandwidth_mbps,
    bandwidth_status,
    format_time_of_day as format_tod,
    lenient_number,
    nan_to_null,
    strict_bandwidth_mbps,
    strict_time_of_day_seconds,
    time_of_day_hour,
    time_of_day_seconds,
    time_of_day_valid,
)
from wattsight.operators.knn import knn_regress as knn_predict
from wattsight.operators.metrics import regression_scores
from wattsight.operators.scaling import fit_zscore
from wattsight.operators.splits import kfold_assign as assign_folds
from wattsight.operators.splits import split_rank, test_flags, train_test_split as split_rows, validation_roles
from wattsight.plans.qos_features import CATEGORY, clean_qos, fit_qos_features, qos_model_table
from wattsight.plans.sql_parts import (
    DECIMAL_RE_SQL,
    SPLIT_HASH_SQL,
    mbps_sql,
    nan_null_sql,
    tod_format_sql,
    tod_ok_sql,
    tod_seconds_sql,
    trim_sql,
)
from wattsight.session import new_work_dir
from wattsight.sources.csv_records import parsed_records, typed_records
from wattsight.sources.tables import QOS_LOG, read_table


def _qos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "qos_log")



# ---------------------------------------------------------------- typed scan
def qos_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed view of the QoS log with a declared schema; every line kept.

    ``bad_columns`` names the text columns whose non-NULL value did not parse.
    """
    df = _qos(spark, tables_dir)
    seconds = time_of_day_seconds("Timestamp")
    mbps = bandwidth_mbps("Required_Bandwidth")
    bad = F.array_compact(
        F.array(
            F.when(F.col("Timestamp").isNotNull() & seconds.isNull(), F.lit("Timestamp")),
            F.when(F.col("Required_Bandwidth").isNotNull() & mbps.isNull(), F.lit("Required_Bandwidth")),
        )
    )
    return df.select(
        "row_id",
        seconds.alias("seconds"),
        F.col("Application_Type").alias("application"),
        nan_to_null("Signal_Strength").alias("signal"),
        nan_to_null("Latency").alias("latency"),
        mbps.alias("required_mbps"),
        nan_to_null("Allocated_Bandwidth").alias("allocated"),
        bad.alias("bad_columns"),
    )


QOS_SCAN_SQL = f"""
SELECT row_id,
       {tod_seconds_sql('Timestamp')} AS seconds,
       Application_Type AS application,
       {nan_null_sql('Signal_Strength')} AS signal,
       {nan_null_sql('Latency')} AS latency,
       {mbps_sql('Required_Bandwidth')} AS required_mbps,
       {nan_null_sql('Allocated_Bandwidth')} AS allocated,
       list_filter([CASE WHEN Timestamp IS NOT NULL AND {tod_seconds_sql('Timestamp')} IS NULL THEN 'Timestamp' END,
                    CASE WHEN Required_Bandwidth IS NOT NULL AND {mbps_sql('Required_Bandwidth')} IS NULL
                         THEN 'Required_Bandwidth' END], lambda x: x IS NOT NULL) AS bad_columns
FROM qos_log
"""


# ---------------------------------------------------------------- bandwidth
def bandwidth_to_mbps(df: DataFrame, strict: bool = False) -> DataFrame:
    """``row_id, required_mbps, status`` for a QoS frame; ``strict`` fails on the first malformed value."""
    mbps = strict_bandwidth_mbps("Required_Bandwidth") if strict else bandwidth_mbps("Required_Bandwidth")
    return df.select("row_id", mbps.alias("required_mbps"), bandwidth_status("Required_Bandwidth").alias("status"))


def normalize_bandwidth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required bandwidth converted to Mbps in lenient mode, with a status per line."""
    return bandwidth_to_mbps(_qos(spark, tables_dir))


NORMALIZE_BANDWIDTH_SQL = f"""
SELECT row_id, {mbps_sql('Required_Bandwidth')} AS required_mbps,
       CASE WHEN Required_Bandwidth IS NULL THEN 'missing'
            WHEN {mbps_sql('Required_Bandwidth')} IS NULL THEN 'malformed' ELSE 'ok' END AS status
FROM qos_log
"""


# ---------------------------------------------------------------- time of day
def time_of_day(df: DataFrame, strict: bool = False) -> DataFrame:
    """``row_id, seconds, valid``; ``strict`` fails the job on the first invalid non-NULL value."""
    seconds = strict_time_of_day_seconds("Timestamp") if strict else time_of_day_seconds("Timestamp")
    return df.select("row_id", seconds.alias("seconds"), time_of_day_valid("Timestamp").alias("valid"))


def parse_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since midnight of each line's time of day, lenient mode."""
    return time_of_day(_qos(spark, tables_dir))


PARSE_TIME_OF_DAY_SQL = f"""
SELECT row_id, {tod_seconds_sql('Timestamp')} AS seconds,
       CASE WHEN Timestamp IS NULL THEN NULL ELSE coalesce({tod_ok_sql('Timestamp')}, false) END AS valid
FROM qos_log
"""


def format_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's time of day rewritten as zero-padded HH:MM:SS."""
    return _qos(spark, tables_dir).select("row_id", format_tod("Timestamp").alias("time_of_day"))


FORMAT_TIME_OF_DAY_SQL = f"SELECT row_id, {tod_format_sql('Timestamp')} AS time_of_day FROM qos_log"


# ---------------------------------------------------------------- numeric coercion and filling
def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-key column as a double: text parsed leniently, NaN as NULL."""
    df = _qos(spark, tables_dir)
    cols = [F.col("row_id")]
    for f in QOS_LOG.fields[1:]:
        if f.dataType.typeName() == "string":
            cols.append(lenient_number(f.name).alias(f.name))
        else:
            cols.append(nan_to_null(f.name).alias(f.name))
    return df.select(*cols)


def _lenient_sql(x: str) -> str:
    s = trim_sql(x)
    return f"(CASE WHEN regexp_matches({s}, {DECIMAL_RE_SQL}) THEN CAST({s} AS DOUBLE) END)"


COERCE_NUMERIC_SQL = f"""
SELECT row_id, {_lenient_sql('Timestamp')} AS Timestamp, {_lenient_sql('User_ID')} AS User_ID,
       {_lenient_sql('Application_Type')} AS Application_Type,
       {nan_null_sql('Signal_Strength')} AS Signal_Strength, {nan_null_sql('Latency')} AS Latency,
       {_lenient_sql('Required_Bandwidth')} AS Required_Bandwidth,
       {nan_null_sql('Allocated_Bandwidth')} AS Allocated_Bandwidth
FROM qos_log
"""


def fill_missing_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features and label with NULL or NaN replaced by 0, after bandwidth conversion."""
    c = clean_qos(_qos(spark, tables_dir))
    return c.select(
        "row_id",
        *[F.coalesce(F.col(x), F.lit(0.0)).alias(x) for x in ("signal", "latency", "required_mbps")],
        "label",
    )


FILL_MISSING_ZERO_SQL = f"""
SELECT row_id, coalesce({nan_null_sql('Signal_Strength')}, 0) AS signal,
       coalesce({nan_null_sql('Latency')}, 0) AS latency,
       coalesce({mbps_sql('Required_Bandwidth')}, 0) AS required_mbps,
       coalesce({nan_null_sql('Allocated_Bandwidth')}, 0) AS label
FROM qos_log
"""


# ---------------------------------------------------------------- scaling and encoding
def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of signal strength, latency and Mbps bandwidth over the whole log.

    The fitted means and deviations are saved below the checkpoint root for
    later rows.
    """
    c = clean_qos(_qos(spark, tables_dir))
    model = fit_zscore(c, ["signal", "latency", "required_mbps"])
    model.save(spark, new_work_dir(spark, "standard-scale") + "/zscore")
    return c.select(
        "row_id",
        model.scaled("signal").alias("signal_z"),
        model.scaled("latency").alias("latency_z"),
        model.scaled("required_mbps").alias("bandwidth_z"),
    )


def _z_sql(x: str, name: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN stddev_pop({x}) OVER () = 0 THEN 0.0 "
        f"ELSE ({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER () END AS {name}"
    )


_CLEAN_SQL = f"""
SELECT row_id, Timestamp, Application_Type,
       {nan_null_sql('Signal_Strength')} AS signal, {nan_null_sql('Latency')} AS latency,
       {mbps_sql('Required_Bandwidth')} AS required_mbps,
       coalesce({nan_null_sql('Allocated_Bandwidth')}, 0) AS label
FROM qos_log
"""

STANDARD_SCALE_SQL = f"""
WITH c AS ({_CLEAN_SQL})
SELECT row_id, {_z_sql('signal', 'signal_z')}, {_z_sql('latency', 'latency_z')},
       {_z_sql('required_mbps', 'bandwidth_z')}
FROM c
"""


def one_hot_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary position and one-hot vector of each line's application category.

    The vocabulary is saved below the checkpoint root; applying it to a value
    outside it fails.
    """
    df = _qos(spark, tables_dir)
    from wattsight.operators.encoding import fit_one_hot

    model = fit_one_hot(df, CATEGORY)
    model.save(spark, new_work_dir(spark, "one-hot-application") + "/categories")
    return model.indexed(df, "app_index").select("row_id", "app_index", model.vector("app_index").alias("app_vector"))


ONE_HOT_APPLICATION_SQL = """
WITH v AS (
  SELECT a, CAST(row_number() OVER (ORDER BY a IS NULL, a COLLATE "C") - 1 AS INT) AS idx
  FROM (SELECT DISTINCT Application_Type AS a FROM qos_log)),
n AS (SELECT count(*) AS k FROM v)
SELECT q.row_id, v.idx AS app_index,
       list_transform(range(n.k), lambda i: CASE WHEN i = v.idx THEN 1.0 ELSE 0.0 END) AS app_vector
FROM qos_log q JOIN v ON q.Application_Type IS NOT DISTINCT FROM v.a CROSS JOIN n
"""


def guarded_steps(df: DataFrame) -> DataFrame:
    """Preparation steps that each need one column; a step whose column is absent is skipped with a notice.

    Returns ``row_id`` plus ``required_mbps`` (bandwidth conversion) and
    ``app_index`` (category position) when their columns exist.
    """
    from wattsight.operators.encoding import fit_one_hot

    out = df
    keep = ["row_id"]
    if "Required_Bandwidth" in df.columns:
        out = out.withColumn("required_mbps", bandwidth_mbps("Required_Bandwidth"))
        keep.append("required_mbps")
    else:
        warnings.warn("column Required_Bandwidth is absent; bandwidth conversion skipped")
    if CATEGORY in df.columns:
        out = fit_one_hot(df, CATEGORY).indexed(out, "app_index")
        keep.append("app_index")
    else:
        warnings.warn(f"column {CATEGORY} is absent; one-hot encoding skipped")
    return out.select(*keep)


def optional_column_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The guarded preparation steps applied to the QoS log as it is."""
    return guarded_steps(_qos(spark, tables_dir))


# ---------------------------------------------------------------- validation
def validation_problems(df: DataFrame) -> DataFrame:
    """One row per line and failing column: ``row_id, column_name, problem, value``."""
    checks = []
    for name in ("Timestamp", "Application_Type", "Signal_Strength", "Latency", "Required_Bandwidth", "Allocated_Bandwidth"):
        c = F.col(name)
        if name in ("Signal_Strength", "Latency", "Allocated_Bandwidth"):
            problem = F.when(c.isNull() | F.isnan(c), F.lit("missing"))
        elif name == "Timestamp":
            problem = F.when(c.isNull(), F.lit("missing")).when(~time_of_day_valid(c), F.lit("malformed"))
        elif name == "Required_Bandwidth":
            problem = F.when(c.isNull(), F.lit("missing")).when(bandwidth_mbps(c).isNull(), F.lit("malformed"))
        else:
            problem = F.when(c.isNull(), F.lit("missing"))
        checks.append(
            F.when(problem.isNotNull(), F.struct(F.lit(name).alias("column_name"), problem.alias("problem"), c.cast("string").alias("value")))
        )
    return df.select("row_id", F.explode(F.array_compact(F.array(*checks))).alias("p")).select("row_id", "p.*")


def qos_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every QoS line with a missing or malformed value, one row per line and problem column."""
    return validation_problems(_qos(spark, tables_dir))


QOS_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT row_id, 'Timestamp' AS column_name,
         CASE WHEN Timestamp IS NULL THEN 'missing' WHEN NOT coalesce({tod_ok_sql('Timestamp')}, false) THEN 'malformed' END AS problem,
         Timestamp AS value FROM qos_log
  UNION ALL
  SELECT row_id, 'Application_Type', CASE WHEN Application_Type IS NULL THEN 'missing' END, Application_Type FROM qos_log
  UNION ALL
  SELECT row_id, 'Signal_Strength', CASE WHEN Signal_Strength IS NULL OR (CAST(Signal_Strength AS VARCHAR) IN ('nan', '-nan')) THEN 'missing' END,
         CASE WHEN (CAST(Signal_Strength AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN' END FROM qos_log
  UNION ALL
  SELECT row_id, 'Latency', CASE WHEN Latency IS NULL OR (CAST(Latency AS VARCHAR) IN ('nan', '-nan')) THEN 'missing' END,
         CASE WHEN (CAST(Latency AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN' END FROM qos_log
  UNION ALL
  SELECT row_id, 'Required_Bandwidth',
         CASE WHEN Required_Bandwidth IS NULL THEN 'missing' WHEN {mbps_sql('Required_Bandwidth')} IS NULL THEN 'malformed' END,
         Required_Bandwidth FROM qos_log
  UNION ALL
  SELECT row_id, 'Allocated_Bandwidth', CASE WHEN Allocated_Bandwidth IS NULL OR (CAST(Allocated_Bandwidth AS VARCHAR) IN ('nan', '-nan')) THEN 'missing' END,
         CASE WHEN (CAST(Allocated_Bandwidth AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN' END FROM qos_log
) WHERE problem IS NOT NULL
"""


# ---------------------------------------------------------------- splits
def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded split of the QoS log: the first ceil(0.2 n) lines in hash order are test."""
    split, _ = test_flags(_qos(spark, tables_dir).select("row_id"))
    return split.select("row_id", "is_test")


_SPLIT_ORDER_SQL = f"""
SELECT row_id, row_number() OVER (ORDER BY {SPLIT_HASH_SQL}, row_id) - 1 AS split_rank,
       count(*) OVER () AS n
FROM qos_log
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH s AS ({_SPLIT_ORDER_SQL})
SELECT row_id, split_rank < ceil(n / 5.0) AS is_test FROM s
"""


def validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of every line: 'test', then 'train' and 'validation' (the last 20% of the training rows)."""
    return validation_roles(_qos(spark, tables_dir).select("row_id")).select("row_id", "role")


VALIDATION_SPLIT_SQL = f"""
WITH s AS ({_SPLIT_ORDER_SQL}),
t AS (SELECT *, CAST(ceil(n / 5.0) AS BIGINT) AS n_test FROM s)
SELECT row_id,
       CASE WHEN split_rank < n_test THEN 'test'
            WHEN split_rank - n_test < floor((n - n_test) * 4 / 5.0) THEN 'train'
            ELSE 'validation' END AS role
FROM t
"""


def kfold_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three contiguous cross-validation folds over the training rows in split order."""
    return assign_folds(_qos(spark, tables_dir).select("row_id")).select("row_id", "fold")


KFOLD_ASSIGN_SQL = f"""
WITH s AS ({_SPLIT_ORDER_SQL}),
t AS (SELECT row_id, split_rank - CAST(ceil(n / 5.0) AS BIGINT) AS p, n - CAST(ceil(n / 5.0) AS BIGINT) AS m
      FROM s WHERE split_rank >= ceil(n / 5.0)),
u AS (SELECT row_id, p, m // 3 AS q, m % 3 AS r FROM t)
SELECT row_id,
       CAST(CASE WHEN p < r * (q + 1) THEN p // (q + 1) ELSE r + (p - r * (q + 1)) // q END AS INT) AS fold
FROM u
"""


def sample_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free 0-based position of every test line in split order."""
    split, _ = split_rows(_qos(spark, tables_dir).select("row_id"))
    return split.where("is_test").select("row_id", F.col("split_rank").alias("sample_index"))


SAMPLE_INDEX_SQL = f"""
WITH s AS ({_SPLIT_ORDER_SQL})
SELECT row_id, split_rank AS sample_index FROM s WHERE split_rank < ceil(n / 5.0)
"""


# ---------------------------------------------------------------- feature preparation
def prepare_features(spark: SparkSession, qos: DataFrame, out_dir: str) -> DataFrame:
    """Write the model-ready table, the quarantine of malformed values and the fitted state to ``out_dir``.

    The written features are ``size, indices, values``; the returned table has them as arrays of all values.
    """
    prepared = qos_model_table(qos, path=f"{out_dir}/prepared")
    prepared.features.save(spark, f"{out_dir}/features")
    quarantine = qos.select(
        "row_id",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("Required_Bandwidth").isNotNull() & bandwidth_mbps("Required_Bandwidth").isNull(),
                           F.struct(F.lit("Required_Bandwidth").alias("column_name"), F.col("Required_Bandwidth").alias("value"))),
                    F.when(F.col("Timestamp").isNotNull() & ~time_of_day_valid("Timestamp"),
                           F.struct(F.lit("Timestamp").alias("column_name"), F.col("Timestamp").alias("value"))),
                )
            )
        ).alias("q"),
    ).select("row_id", "q.*")
    quarantine.write.parquet(f"{out_dir}/quarantine")
    return prepared.table.withColumn("features", prepared.features.all_values())


def qos_feature_prep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model-ready QoS table: scaled features, label and split role, written as a table."""
    return prepare_features(spark, _qos(spark, tables_dir), new_work_dir(spark, "qos-feature-prep"))


# ---------------------------------------------------------------- nearest neighbours
def knn_predictions(qos: DataFrame, k: int = 5, **block_options) -> DataFrame:
    """``row_id, predicted, actual, mean_d2`` for every test line, from the k nearest training lines."""
    prepared = qos_model_table(qos)
    preds = knn_predict(
        prepared.train, prepared.test, k=k, n_train=prepared.sizes.n_train, n_queries=prepared.sizes.n_test, **block_options
    )
    return preds.join(prepared.test.select("row_id", F.col("label").alias("actual")), "row_id", "right").select(
        "row_id", "predicted", "actual", "mean_d2"
    )


def knn_regress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact five-nearest-neighbour prediction of allocated bandwidth for every test line."""
    return knn_predictions(_qos(spark, tables_dir)).select("row_id", "predicted", "actual")


def knn_scorecard(predictions: DataFrame) -> DataFrame:
    """One 'KNN' row: n_test, mse, mae and r2 over the test lines."""
    scores = regression_scores(predictions, n_name="n_test")
    return scores.select(F.lit("KNN").alias("model"), "n_test", "mse", "mae", "r2")


def qos_knn_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole bandwidth job: clean, encode, split, predict from the 5 nearest lines, score the test lines."""
    return knn_scorecard(knn_regress(spark, tables_dir))


_FEATURES_SQL = f"""
WITH c AS ({_CLEAN_SQL}),
z AS (
  SELECT row_id, Application_Type AS app, label,
         coalesce(CASE WHEN signal IS NULL THEN NULL WHEN stddev_pop(signal) OVER () = 0 THEN 0.0
                       ELSE (signal - avg(signal) OVER ()) / stddev_pop(signal) OVER () END, 0) AS z1,
         coalesce(CASE WHEN latency IS NULL THEN NULL WHEN stddev_pop(latency) OVER () = 0 THEN 0.0
                       ELSE (latency - avg(latency) OVER ()) / stddev_pop(latency) OVER () END, 0) AS z2,
         coalesce(CASE WHEN required_mbps IS NULL THEN NULL WHEN stddev_pop(required_mbps) OVER () = 0 THEN 0.0
                       ELSE (required_mbps - avg(required_mbps) OVER ()) / stddev_pop(required_mbps) OVER () END, 0) AS z3,
         row_number() OVER (ORDER BY {SPLIT_HASH_SQL}, row_id) - 1 AS split_rank,
         count(*) OVER () AS n
  FROM c)
SELECT *, split_rank < ceil(n / 5.0) AS is_test FROM z
"""

KNN_REGRESS_SQL = f"""
WITH f AS ({_FEATURES_SQL}),
pairs AS (
  SELECT q.row_id, q.label AS actual, t.label,
         row_number() OVER (PARTITION BY q.row_id ORDER BY
           round((q.z1 - t.z1) * (q.z1 - t.z1) + (q.z2 - t.z2) * (q.z2 - t.z2) + (q.z3 - t.z3) * (q.z3 - t.z3)
                 + CASE WHEN q.app IS NOT DISTINCT FROM t.app THEN 0 ELSE 2 END, 9), t.row_id) AS rk
  FROM f q JOIN f t ON q.is_test AND NOT t.is_test)
SELECT row_id, avg(label) AS predicted, any_value(actual) AS actual
FROM pairs WHERE rk <= 5 GROUP BY row_id
"""

QOS_KNN_SCORECARD_SQL = f"""
WITH p AS ({KNN_REGRESS_SQL})
SELECT 'KNN' AS model, count(*) AS n_test, avg((actual - predicted) * (actual - predicted)) AS mse,
       avg(abs(actual - predicted)) AS mae,
       CASE WHEN var_pop(actual) = 0 THEN (CASE WHEN avg((actual - predicted) * (actual - predicted)) = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - avg((actual - predicted) * (actual - predicted)) / var_pop(actual) END AS r2
FROM p
"""


def approx_knn_predictions(qos: DataFrame, k: int = 5, **options) -> DataFrame:
    """``row_id, predicted, actual, mean_d2`` for every test line, from grid-cell neighbour search."""
    from wattsight.operators.approx_knn import approx_knn_regress as approx_predict

    prepared = qos_model_table(qos)
    preds = approx_predict(prepared.train, prepared.test, k=k, n_train=prepared.sizes.n_train, **options)
    return preds.join(prepared.test.select("row_id", F.col("label").alias("actual")), "row_id", "right").select(
        "row_id", "predicted", "actual", "mean_d2"
    )


def approx_knn_regress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate five-nearest-neighbour prediction for every test line, for large tables."""
    return approx_knn_predictions(_qos(spark, tables_dir)).select("row_id", "predicted", "actual")


QOS_FEATURE_PREP_SQL = f"""
WITH f AS ({_FEATURES_SQL}),
v AS (SELECT a, CAST(row_number() OVER (ORDER BY a IS NULL, a COLLATE "C") - 1 AS INT) AS idx
      FROM (SELECT DISTINCT Application_Type AS a FROM qos_log)),
k AS (SELECT count(*) AS k FROM v)
SELECT q.row_id, {tod_format_sql('q.Timestamp')} AS time_of_day, {mbps_sql('q.Required_Bandwidth')} AS required_mbps,
       list_concat([f.z1, f.z2, f.z3], list_transform(range(k.k), lambda i: CASE WHEN i = v.idx THEN 1.0 ELSE 0.0 END)) AS features,
       f.label, f.is_test
FROM qos_log q JOIN f ON q.row_id = f.row_id JOIN v ON q.Application_Type IS NOT DISTINCT FROM v.a CROSS JOIN k
"""


# ---------------------------------------------------------------- demand and grant
def bandwidth_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bandwidth required, granted and missing per application and hour of day.

    Only lines with both numbers count. A surplus on one line never makes up for
    a shortfall on another.
    """
    lines = _qos(spark, tables_dir).select(
        F.col("Application_Type").alias("application"),
        time_of_day_hour("Timestamp").alias("hour"),
        bandwidth_mbps("Required_Bandwidth").alias("required"),
        nan_to_null("Allocated_Bandwidth").alias("granted"),
    ).where("required IS NOT NULL AND granted IS NOT NULL")
    short = F.col("granted") < F.col("required")
    return lines.groupBy("application", "hour").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("required").alias("required_mbps"),
        F.sum("granted").alias("allocated_mbps"),
        F.count(F.when(short, 1)).alias("n_short"),
        F.sum(F.when(short, F.col("required") - F.col("granted")).otherwise(0.0)).alias("shortfall_mbps"),
    )


BANDWIDTH_SHORTFALL_SQL = f"""
SELECT application, hour, count(*) AS n_lines, sum(required) AS required_mbps, sum(granted) AS allocated_mbps,
       count(*) FILTER (WHERE granted < required) AS n_short, sum(greatest(required - granted, 0)) AS shortfall_mbps
FROM (SELECT Application_Type AS application, {tod_seconds_sql('Timestamp')} // 3600 AS hour,
             {mbps_sql('Required_Bandwidth')} AS required, {nan_null_sql('Allocated_Bandwidth')} AS granted FROM qos_log)
WHERE required IS NOT NULL AND granted IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------- CSV export
def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log's CSV export as typed columns, every record kept; malformed records also go to a quarantine table."""
    lines = read_table(spark, tables_dir, "qos_log_csv")
    records = parsed_records(lines)
    records.where("malformed").select("line_id", "line").write.parquet(new_work_dir(spark, "csv-quarantine"))
    return typed_records(records)
