"""Training sets for the fault classifier, drawn from the live feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.faults import MEASURES, all_present, rule_fault_label
from wattsight.operators.splits import split_segments
from wattsight.plans.grid_jobs import distinct_readings, filled_inputs
from wattsight.plans.sql_parts import rule_sql
from wattsight.session import new_work_dir, table_path, written
from wattsight.sources.tables import FAULT_TRAINING, read_table

#: Readings of each fault class in one part of the mix.
CLASS_MIX = {0: 7, 1: 1, 2: 1, 3: 1}
#: Phase voltages of a reading that is surely normal.
NORMAL_VOLTS = (220.0, 250.0)


def labelled_readings(readings: DataFrame) -> DataFrame:
    """``sample_id``, the measures, ``fault_type`` by the threshold rule and ``unclear``, for each distinct complete reading.

    A reading is unclear when the rule sees no fault although a phase voltage
    is outside the normal range.
    """
    distinct = distinct_readings(readings)
    filled = distinct.select(F.col("reading_id").alias("sample_id"), *[c.alias(m) for m, c in filled_inputs(distinct).items()])
    odd_voltage = reduce(lambda a, b: a | b, [~F.col(m).between(*NORMAL_VOLTS) for m in MEASURES if m.startswith("voltage")])
    labelled = filled.where(all_present(MEASURES)).withColumn("fault_type", rule_fault_label())
    return labelled.withColumn("unclear", (F.col("fault_type") == 0) & odd_voltage)


def class_mix(samples: DataFrame, mix: dict[int, int] = CLASS_MIX) -> DataFrame:
    """As many ``samples`` as there are in exactly the class proportions of ``mix``, each class drawn in split order."""
    counts = dict(samples.groupBy("fault_type").count().collect())
    parts = min(counts.get(fault, 0) // share for fault, share in mix.items())
    drawn = [split_segments(samples.where(F.col("fault_type") == fault), [parts * share], "sample_id").where("segment = 0") for fault, share in mix.items()]
    return reduce(DataFrame.unionByName, drawn).select(*samples.columns) if parts else samples.limit(0)


def feed_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier's next training set: real readings, labelled by the threshold rule, in a fixed class mix.

    It is written as a table ``fault_training`` in a folder of its own, which
    the training job can be pointed at. Unclear readings are never drawn; they
    go to the table ``unclear_readings`` beside it, to be labelled by hand.
    """
    labelled = written(labelled_readings(read_table(spark, tables_dir, "grid_readings")), "labelled-readings")
    folder = new_work_dir(spark, "feed-training-set")
    labelled.where("unclear").select("sample_id", *MEASURES).write.parquet(table_path(folder, "unclear_readings"))
    class_mix(labelled.where("NOT unclear")).select(*FAULT_TRAINING.names).write.parquet(table_path(folder, "fault_training"))
    return read_table(spark, folder, "fault_training").withColumnRenamed("sample_id", "reading_id")


#: The drawn readings with their measures and class.
FEED_TRAINING_SET_SQL = f"""
WITH r AS (SELECT reading_id, voltage_R, voltage_Y, voltage_B, current_R, current_Y, current_B,
                  coalesce(neutral_current, abs(current_R - current_Y + current_B) / 3) AS neutral_current, frequency
           FROM grid_readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1),
c AS (SELECT *, {rule_sql()} AS fault_type FROM r
      WHERE {' AND '.join(f"coalesce(CAST({m} AS VARCHAR), 'nan') NOT IN ('nan', '-nan')" for m in MEASURES)}),
d AS (SELECT *, row_number() OVER (PARTITION BY fault_type ORDER BY CAST(('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8)) AS BIGINT), reading_id) AS place
      FROM c WHERE fault_type > 0 OR (least(voltage_R, voltage_Y, voltage_B) >= 220 AND greatest(voltage_R, voltage_Y, voltage_B) <= 250)),
m AS (SELECT least(count(*) FILTER (WHERE fault_type = 0) // 7, count(*) FILTER (WHERE fault_type = 1),
                   count(*) FILTER (WHERE fault_type = 2), count(*) FILTER (WHERE fault_type = 3)) AS parts FROM d)
SELECT reading_id, {', '.join(MEASURES)}, fault_type FROM d, m WHERE place <= parts * CASE fault_type WHEN 0 THEN 7 ELSE 1 END
"""
