"""What the corpus operators share: reading tables, written intermediate tables, ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.session import new_work_dir, table_path

#: Characters that count as white space between words and at line ends.
BLANKS = " \t\n\x0b\x0c\r"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def written(spark: SparkSession, frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once as Parquet in the cluster's shared folder and read back.

    Later steps read the files instead of computing the rows again, also after
    an executor was lost.
    """
    path = new_work_dir(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, null counting as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case only A to Z. ``lower`` does just that, and faster, where all characters are ASCII."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )
