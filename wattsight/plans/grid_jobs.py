"""Jobs over live grid readings: de-duplication, validation, lateness, fault classification.

Readings arrive at least once: about one in a hundred is delivered twice,
identical in every column, so every per-reading result first collapses rows
by ``reading_id`` (a partial aggregate, no group gathering). Per-meter results
are aggregates too, because one busy meter can send a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.functions.faults import (
    MEASURES,
    OBSERVATION_HIGH,
    OBSERVATION_LOW,
    all_present,
    computed_neutral,
    filled_neutral,
    is_missing,
    rule_fault_label as rule_label,
)
from wattsight.functions.hashing import uniform
from wattsight.functions.instants import utc_date
from wattsight.functions.text import nan_to_null
from wattsight.operators.network import FaultClassifier, deployed_classifier
from wattsight.operators.scaling import fit_minmax
from wattsight.plans.sql_parts import network_sql, rule_sql
from wattsight.session import checkpoint_root, new_work_dir
from wattsight.sources.tables import GRID_READINGS, read_table

READING_COLUMNS = [f.name for f in GRID_READINGS.fields]
# Largest difference between a reported and a computed neutral current still taken as agreement.
NEUTRAL_TOLERANCE = 0.0006


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "grid_readings")


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``; repeated deliveries are identical, so any copy will do."""
    return readings.dropDuplicates(["reading_id"])


def load_classifier(spark: SparkSession, tables_dir: str) -> FaultClassifier:
    """The deployed fault classifier of a tables folder."""
    return deployed_classifier(read_table(spark, tables_dir, "fault_scaler"), read_table(spark, tables_dir, "fault_model"))


# ---------------------------------------------------------------- per-reading columns
def reading_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered more than once collapsed into one row each."""
    return distinct_readings(_readings(spark, tables_dir)).select(*READING_COLUMNS)


READING_DEDUP_SQL = """
SELECT reading_id, any_value(meter_id) AS meter_id, any_value(time) AS time, any_value(received_at) AS received_at,
       any_value(voltage_R) AS voltage_R, any_value(voltage_Y) AS voltage_Y, any_value(voltage_B) AS voltage_B,
       any_value(current_R) AS current_R, any_value(current_Y) AS current_Y, any_value(current_B) AS current_B,
       any_value(neutral_current) AS neutral_current, any_value(frequency) AS frequency
FROM grid_readings GROUP BY reading_id
"""

_DISTINCT_SQL = "(SELECT * FROM grid_readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1)"


def neutral_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computed neutral current beside the reported one, the filled value and a mismatch flag."""
    r = distinct_readings(_readings(spark, tables_dir))
    computed = computed_neutral()
    reported = F.col("neutral_current")
    mismatch = F.when(reported.isNotNull() & computed.isNotNull(), F.abs(reported - computed) > F.lit(NEUTRAL_TOLERANCE))
    return r.select(
        "reading_id",
        computed.alias("computed"),
        reported.alias("reported"),
        F.coalesce(reported, computed).alias("neutral"),
        mismatch.alias("mismatch"),
    )


NEUTRAL_CURRENT_SQL = f"""
SELECT reading_id, abs(current_R - current_Y + current_B) / 3 AS computed, neutral_current AS reported,
       coalesce(neutral_current, abs(current_R - current_Y + current_B) / 3) AS neutral,
       CASE WHEN neutral_current IS NOT NULL AND abs(current_R - current_Y + current_B) IS NOT NULL
            THEN abs(neutral_current - abs(current_R - current_Y + current_B) / 3) > 0.0006 END AS mismatch
FROM {_DISTINCT_SQL}
"""


def filled_inputs(df: DataFrame) -> dict[str, Column]:
    """The eight classifier inputs with a NULL neutral current filled from the phase currents."""
    return {m: (filled_neutral() if m == "neutral_current" else F.col(m)) for m in MEASURES}


def assemble_reading_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight measures of each reading as a vector in input order; NULL when any is missing."""
    r = distinct_readings(_readings(spark, tables_dir))
    inputs = filled_inputs(r)
    complete = all_present(inputs.values())
    return r.select(
        "reading_id",
        F.when(complete, F.array(*inputs.values())).alias("features"),
        complete.alias("complete"),
    )


_FILLED_SQL = (
    "voltage_R, voltage_Y, voltage_B, current_R, current_Y, current_B, "
    "coalesce(neutral_current, abs(current_R - current_Y + current_B) / 3) AS neutral_current, frequency"
)
_COMPLETE_SQL = " AND ".join(f"{m} IS NOT NULL AND NOT (CAST({m} AS VARCHAR) IN ('nan', '-nan'))" for m in MEASURES)

ASSEMBLE_READING_VECTOR_SQL = f"""
WITH r AS (SELECT reading_id, {_FILLED_SQL} FROM {_DISTINCT_SQL})
SELECT reading_id,
       CASE WHEN {_COMPLETE_SQL} THEN [{', '.join(MEASURES)}] END AS features,
       coalesce({_COMPLETE_SQL}, false) AS complete
FROM r
"""


def rule_fault_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold-rule fault class of every reading from its phase voltages."""
    r = distinct_readings(_readings(spark, tables_dir))
    return r.select("reading_id", rule_label().alias("rule_type"))


RULE_FAULT_LABEL_SQL = f"SELECT reading_id, {rule_sql()} AS rule_type FROM {_DISTINCT_SQL}"


# ---------------------------------------------------------------- fault augmentation
def plant_faults(readings: DataFrame, key: str = "reading_id") -> DataFrame:
    """Plant seeded voltage sags into readings and label them.

    The class is 0, 1, 2 or 3 as ``U('fault')`` falls below 0.7, 0.8, 0.9 or 1.
    Class 1 sags R; class 2 sags R and Y to one shared draw; class 3 sags all
    three with separate draws. Sagged values are ``50 * U(...)``; currents stay.
    """
    u = uniform("fault", key)
    cls = F.when(u < 0.7, 0).when(u < 0.8, 1).when(u < 0.9, 2).otherwise(3)
    sag_r, sag_y, sag_b = (F.lit(50.0) * uniform(s, key) for s in ("sag_r", "sag_y", "sag_b"))
    withcls = readings.withColumn("fault_type", cls.cast("int"))
    c = F.col("fault_type")
    return withcls.withColumns(
        {
            "voltage_R": F.when(c >= 1, sag_r).otherwise(F.col("voltage_R")),
            "voltage_Y": F.when(c == 2, sag_r).when(c == 3, sag_y).otherwise(F.col("voltage_Y")),
            "voltage_B": F.when(c == 3, sag_b).otherwise(F.col("voltage_B")),
        }
    )


def augment_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A labelled fault training set made by planting seeded sags into the delivered readings."""
    r = distinct_readings(_readings(spark, tables_dir))
    return plant_faults(r).select("reading_id", *MEASURES, "fault_type")


def _u_sql(salt: str) -> str:
    return f"(CAST(('0x' || substr(md5('{salt}:' || CAST(reading_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0)"


AUGMENT_FAULTS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN {_u_sql('fault')} < 0.7 THEN 0 WHEN {_u_sql('fault')} < 0.8 THEN 1
                          WHEN {_u_sql('fault')} < 0.9 THEN 2 ELSE 3 END AS ft FROM {_DISTINCT_SQL})
SELECT reading_id,
       CASE WHEN ft >= 1 THEN 50 * {_u_sql('sag_r')} ELSE voltage_R END AS voltage_R,
       CASE WHEN ft = 2 THEN 50 * {_u_sql('sag_r')} WHEN ft = 3 THEN 50 * {_u_sql('sag_y')} ELSE voltage_Y END AS voltage_Y,
       CASE WHEN ft = 3 THEN 50 * {_u_sql('sag_b')} ELSE voltage_B END AS voltage_B,
       current_R, current_Y, current_B, neutral_current, frequency, CAST(ft AS INT) AS fault_type
FROM r
"""


# ---------------------------------------------------------------- scaling
def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max bounds fitted on the labelled readings, applied to the live readings (unclipped).

    The fitted bounds are saved below the checkpoint root, to be applied to streams.
    """
    model = fit_minmax(read_table(spark, tables_dir, "fault_training"), list(MEASURES))
    model.save(spark, new_work_dir(spark, "minmax-bounds") + "/scaler")
    r = distinct_readings(_readings(spark, tables_dir))
    return r.select("reading_id", model.vector().alias("scaled"))


def _bounds_sql() -> str:
    aggs = ", ".join(
        f"min(CASE WHEN (CAST({m} AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE {m} END) AS lo_{m}, max(CASE WHEN (CAST({m} AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE {m} END) AS hi_{m}"
        for m in MEASURES
    )
    return f"SELECT {aggs} FROM fault_training"


MINMAX_SCALE_SQL = f"""
WITH b AS ({_bounds_sql()})
SELECT reading_id, [{', '.join(f"(CASE WHEN (CAST({m} AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE {m} END - lo_{m}) / (CASE WHEN hi_{m} = lo_{m} THEN 1 ELSE hi_{m} - lo_{m} END)" for m in MEASURES)}] AS scaled
FROM {_DISTINCT_SQL} CROSS JOIN b
"""


# ---------------------------------------------------------------- validation and quality
def validation_reasons(df: DataFrame) -> DataFrame:
    """Add ``reason`` ('missing', 'out_of_range' or NULL) and ``bad_columns`` for each reading."""
    inputs = filled_inputs(df)
    missing = [F.when(is_missing(c), F.lit(m)) for m, c in inputs.items()]
    outside = [
        F.when(~is_missing(c) & ((c < F.lit(OBSERVATION_LOW)) | (c > F.lit(OBSERVATION_HIGH))), F.lit(m))
        for m, c in inputs.items()
    ]
    any_missing = ~all_present(inputs.values())
    bad_missing = F.array_compact(F.array(*missing))
    bad_range = F.array_compact(F.array(*outside))
    reason = F.when(any_missing, F.lit("missing")).when(F.size(bad_range) > 0, F.lit("out_of_range"))
    return df.withColumns(
        {"reason": reason, "bad_columns": F.when(any_missing, bad_missing).when(F.size(bad_range) > 0, bad_range)}
    )


def split_valid_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing readings unchanged, failing readings with reason and bad columns)."""
    checked = validation_reasons(distinct_readings(readings))
    passed = checked.where(F.col("reason").isNull()).drop("reason", "bad_columns")
    failed = checked.where(F.col("reason").isNotNull()).select("reading_id", "meter_id", "reason", "bad_columns")
    return passed, failed


def reading_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a missing measure or a value outside the observation bounds, written to a quarantine table."""
    _, failed = split_valid_readings(_readings(spark, tables_dir))
    path = new_work_dir(spark, "reading-quarantine")
    failed.write.parquet(path)
    return spark.read.parquet(path)


def _bad_list_sql(cond) -> str:
    items = ", ".join(f"CASE WHEN {cond(m)} THEN '{m}' END" for m in MEASURES)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


READING_VALIDATION_SQL = f"""
WITH r AS (SELECT reading_id, meter_id, {_FILLED_SQL} FROM {_DISTINCT_SQL}),
c AS (SELECT reading_id, meter_id,
             {_bad_list_sql(lambda m: f"({m} IS NULL OR (CAST({m} AS VARCHAR) IN ('nan', '-nan')))")} AS miss,
             {_bad_list_sql(lambda m: f"({m} IS NOT NULL AND NOT (CAST({m} AS VARCHAR) IN ('nan', '-nan')) AND ({m} < 0 OR {m} > 300))")} AS outr
      FROM r)
SELECT reading_id, meter_id, CASE WHEN len(miss) > 0 THEN 'missing' ELSE 'out_of_range' END AS reason,
       CASE WHEN len(miss) > 0 THEN miss ELSE outr END AS bad_columns
FROM c WHERE len(miss) > 0 OR len(outr) > 0
"""


def meter_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: delivered, distinct, repeated, incomplete and out-of-range readings."""
    r = _readings(spark, tables_dir)
    per_reading = r.groupBy("reading_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in READING_COLUMNS if c != "reading_id"]
    )
    checked = validation_reasons(per_reading)
    return checked.groupBy("meter_id").agg(
        F.sum("copies").alias("n_delivered"),
        F.count(F.lit(1)).alias("n_readings"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeated"),
        F.count(F.when(F.col("reason") == "missing", 1)).alias("n_missing"),
        F.count(F.when(F.col("reason") == "out_of_range", 1)).alias("n_out_of_range"),
    )


METER_DATA_QUALITY_SQL = f"""
WITH d AS (SELECT meter_id, count(*) AS n_delivered, count(DISTINCT reading_id) AS n_readings FROM grid_readings GROUP BY meter_id),
v AS ({READING_VALIDATION_SQL})
SELECT d.meter_id, d.n_delivered, d.n_readings, d.n_delivered - d.n_readings AS n_repeated,
       count(*) FILTER (WHERE v.reason = 'missing') AS n_missing,
       count(*) FILTER (WHERE v.reason = 'out_of_range') AS n_out_of_range
FROM d LEFT JOIN v ON d.meter_id = v.meter_id GROUP BY ALL
"""


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: readings that arrived after a later-measured one, and the worst delay.

    A reading is late when some reading of the same meter with a greater
    ``time`` was received strictly earlier. The meter's timeline is cut into
    hourly buckets: inside a bucket a window gives the earliest arrival among
    later-measured rows, and a small per-bucket table gives the earliest
    arrival of all later buckets, so a busy meter never forms one window
    partition.
    """
    r = distinct_readings(_readings(spark, tables_dir)).select(
        "meter_id",
        F.unix_micros("time").alias("t_us"),
        F.unix_micros("received_at").alias("r_us"),
    ).withColumn("bucket", F.floor(F.col("t_us") / F.lit(3_600_000_000)))
    # Windows run from the latest row back, so that each frame grows by a row instead of being read anew.
    # Both the row-level window and the per-bucket table read the de-duplicated rows;
    # a checkpoint of these four narrow columns spares a second scan and shuffle.
    checkpoint_root(r.sparkSession)
    r = r.checkpoint(eager=True)
    inside = Window.partitionBy("meter_id", "bucket").orderBy(F.desc("t_us")).rangeBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("meter_id", "bucket")
    local = r.withColumns(
        {"later_min_in_bucket": F.min("r_us").over(inside), "bucket_min": F.min("r_us").over(whole)}
    )
    buckets = local.groupBy("meter_id", "bucket").agg(F.min("bucket_min").alias("bucket_min"))
    after = Window.partitionBy("meter_id").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    later_buckets = buckets.withColumn("later_min_buckets", F.min("bucket_min").over(after)).drop("bucket_min")
    joined = local.join(later_buckets, ["meter_id", "bucket"], "inner")
    earliest_later = F.least("later_min_in_bucket", "later_min_buckets")
    late = F.coalesce(earliest_later < F.col("r_us"), F.lit(False))
    return joined.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(late, 1)).alias("n_late"),
        (F.max(F.col("r_us") - F.col("t_us")) / F.lit(1e6)).alias("max_delay_seconds"),
    )


LATE_READINGS_SQL = f"""
WITH r AS (SELECT meter_id, epoch_us(time) AS t, epoch_us(received_at) AS rc FROM {_DISTINCT_SQL}),
x AS (SELECT *, min(rc) OVER (PARTITION BY meter_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min FROM r)
SELECT meter_id, count(*) AS n_readings, count(*) FILTER (WHERE later_min < rc) AS n_late,
       max(rc - t) / 1e6 AS max_delay_seconds
FROM x GROUP BY meter_id
"""


def latest_reading_per_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's reading with the greatest time, ties to the greater reading_id."""
    r = _readings(spark, tables_dir)
    cols = [c for c in READING_COLUMNS if c not in ("meter_id", "received_at")]
    # Whole rows are compared only among those of the latest time; the first aggregate hashes two numbers and never sorts.
    newest = r.groupBy(F.col("meter_id").alias("meter")).agg(F.max("time").alias("latest"))
    candidates = r.join(newest, F.col("meter_id").eqNullSafe(F.col("meter")) & F.col("time").eqNullSafe(F.col("latest")), "left_semi")
    latest = candidates.groupBy("meter_id").agg(F.max_by(F.struct(*cols), "reading_id").alias("r"))
    return latest.select("meter_id", "r.*")


LATEST_READING_PER_METER_SQL = """
SELECT meter_id, reading_id, time, voltage_R, voltage_Y, voltage_B, current_R, current_Y, current_B, neutral_current, frequency
FROM grid_readings QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY time DESC, reading_id DESC) = 1
"""


# ---------------------------------------------------------------- classification
CLASSIFIED_COLUMNS = ["reading_id", "meter_id", "time", "date", *MEASURES, "probabilities", "fault_type"]


def classify_readings(readings: DataFrame, classifier: FaultClassifier) -> tuple[DataFrame, DataFrame]:
    """Score readings with complete inputs; return (classified rows, readings with a missing input).

    Works on batch and streaming frames alike. The neutral current is filled
    from the phase currents first.
    """
    inputs = filled_inputs(readings)
    filled = readings.withColumn("neutral_current", inputs["neutral_current"])
    complete = all_present([F.col(m) for m in MEASURES])
    ok = filled.where(complete)
    bad = filled.where(~complete)
    scored = classifier.score(ok).withColumn("date", utc_date("time"))
    return scored.select(*CLASSIFIED_COLUMNS), bad


def classified_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct live reading with complete inputs, classified by the deployed model."""
    classified, _ = classify_readings(distinct_readings(_readings(spark, tables_dir)), load_classifier(spark, tables_dir))
    return classified


def meter_fault_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of classified readings per meter and fault class."""
    c = classified_readings(spark, tables_dir)
    ft = F.col("fault_type")
    return c.groupBy("meter_id", "date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        *[F.count(F.when(ft == i, 1)).alias(name) for i, name in enumerate(["n_normal", "n_lg", "n_ll", "n_lllg"])],
    )


def rule_model_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (threshold-rule class, deployed-model class) over the classified live readings."""
    c = classified_readings(spark, tables_dir)
    return c.groupBy(rule_label().alias("rule_type"), F.col("fault_type").alias("model_type")).agg(F.count(F.lit(1)).alias("n"))


_CLASSIFIED_SQL = f"""
WITH r AS (SELECT reading_id, meter_id, time, {_FILLED_SQL} FROM {_DISTINCT_SQL}),
k AS (SELECT * FROM r WHERE {_COMPLETE_SQL}),
n AS ({network_sql("SELECT * FROM k", "reading_id")})
SELECT k.*, CAST(k.time AS DATE) AS date, n.probabilities, n.predicted AS fault_type FROM k JOIN n ON k.reading_id = n.reading_id
"""

METER_FAULT_COUNTS_SQL = f"""
SELECT meter_id, date, count(*) AS n_readings, count(*) FILTER (WHERE fault_type = 0) AS n_normal,
       count(*) FILTER (WHERE fault_type = 1) AS n_lg, count(*) FILTER (WHERE fault_type = 2) AS n_ll,
       count(*) FILTER (WHERE fault_type = 3) AS n_lllg
FROM ({_CLASSIFIED_SQL}) GROUP BY meter_id, date
"""

RULE_MODEL_CONFUSION_SQL = f"""
SELECT {rule_sql()} AS rule_type, fault_type AS model_type, count(*) AS n FROM ({_CLASSIFIED_SQL}) GROUP BY ALL
"""

STREAM_FAULT_CLASSIFICATION_SQL = f"""
SELECT reading_id, meter_id, time, date, {', '.join(MEASURES)}, probabilities, fault_type FROM ({_CLASSIFIED_SQL})
"""

FAULT_ALERTS_SQL = f"""
SELECT reading_id, time, fault_type,
       CASE fault_type WHEN 0 THEN '✅ Normal Condition' WHEN 1 THEN '⚠️ Line-to-Ground (LG) Fault Detected!'
                       WHEN 2 THEN '⚠️ Line-to-Line (LL) Fault Detected!' WHEN 3 THEN '⚠️ Three-Phase (LLLG) Fault Detected!' END AS message,
       [{', '.join(MEASURES)}] AS readings
FROM ({_CLASSIFIED_SQL})
"""

STREAM_FAULT_COUNTS_SQL = f"SELECT fault_type, count(*) AS n FROM ({_CLASSIFIED_SQL}) GROUP BY fault_type"

STREAM_LATEST_READING_SQL = """
SELECT reading_id, meter_id, time, received_at, voltage_R, voltage_Y, voltage_B, current_R, current_Y, current_B,
       neutral_current, frequency
FROM grid_readings ORDER BY time DESC, reading_id DESC LIMIT 1
"""


def feed_store_differences(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Readings lost between feed and store, stored without a source, or stored more than once.

    ``readings`` is the feed, in which deliveries may repeat; ``stored`` holds
    ``reading_id`` and ``time`` of every row written. A reading is expected in
    the store when all its measures are present, the neutral current filled.
    """
    feed = readings.where("reading_id IS NOT NULL").groupBy("reading_id").agg(
        F.max(all_present(list(filled_inputs(readings).values()))).alias("expected"), F.min("time").alias("measured_at")
    )
    kept = stored.where("reading_id IS NOT NULL").groupBy("reading_id").agg(F.count(F.lit(1)).alias("n"), F.min("time").alias("stored_time"))
    n, expected = F.coalesce("n", F.lit(0)), F.coalesce("expected", F.lit(False))
    problem = F.when(expected & (n == 0), "lost").when(expected & (n > 1), "repeated").when(~expected & (n > 0), "unknown")
    return (
        feed.join(kept, "reading_id", "full")
        .select("reading_id", problem.alias("problem"), n.alias("n_stored"), F.when(F.col("expected").isNull(), F.col("stored_time")).otherwise(F.col("measured_at")).alias("time"))
        .where("problem IS NOT NULL")
    )


def store_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the live readings with what the streams wrote to the time-series store."""
    return feed_store_differences(_readings(spark, tables_dir), read_table(spark, tables_dir, "grid_store"))


STORE_RECONCILIATION_SQL = f"""
WITH r AS (SELECT reading_id, time, {_FILLED_SQL} FROM {_DISTINCT_SQL} WHERE reading_id IS NOT NULL),
f AS (SELECT reading_id, time, ({_COMPLETE_SQL}) AS expected FROM r),
s AS (SELECT reading_id, count(*) AS n, min(time) AS time FROM grid_store WHERE reading_id IS NOT NULL GROUP BY reading_id)
SELECT reading_id, CASE WHEN NOT coalesce(expected, false) THEN 'unknown' WHEN n IS NULL THEN 'lost' ELSE 'repeated' END AS problem,
       coalesce(n, 0) AS n_stored, CASE WHEN expected IS NULL THEN s.time ELSE f.time END AS time
FROM f FULL JOIN s USING (reading_id)
WHERE CASE WHEN coalesce(expected, false) THEN coalesce(n, 0) <> 1 ELSE n > 0 END
"""
