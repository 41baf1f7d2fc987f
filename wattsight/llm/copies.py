"""Exact copies of documents, found by a streaming job with keyed state on disk.

The stream keeps one entry per distinct content and never expires it: the
digest of the text without white space, the identifier and length of the best
row so far, and the number of rows. The entry's identifier and digest locate
the full text. Rows that hit the same entry are compared by all their bytes;
each task first reduces them to two per entry, so large groups stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattsight.llm.corpus import corpus_table, whole_text
from wattsight.session import new_work_dir

#: Keyed state on the executors' disks. Many small stores must not each reserve megabytes ahead.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_blanks(column: str = "text"):
    """The text without its ASCII white space: what two copies must share."""
    return F.regexp_replace(whole_text(column), r"[\x20\x09-\x0D]+", "")


def _content_groups(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """One row per digest: its best row's identifier and its number of rows, kept up by a stream."""
    changes = new_work_dir(spark, "copy-groups")
    longest_then_first = F.struct(F.col("doc_id").isNotNull(), F.col("n_chars"), -F.col("doc_id"))
    groups = (
        spark.readStream.schema(schema).parquet(folder)
        .groupBy("text_sha256")
        .agg(F.max_by("doc_id", longest_then_first).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )

    def keep_changes(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number)).write.mode("overwrite").parquet(f"{changes}/n={number}")

    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        query = (
            groups.writeStream.outputMode("update").foreachBatch(keep_changes)
            .option("checkpointLocation", new_work_dir(spark, "copy-state"))
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    latest = F.max_by(F.struct("keep_id", "group_size"), "batch").alias("latest")
    return spark.read.parquet(f"{changes}/n=*").groupBy("text_sha256").agg(latest).select("text_sha256", "latest.*")


def _differing_groups(documents: DataFrame) -> int:
    """How many digests stand for more than one content, by their first and last content in byte order."""
    contents = documents.select(without_blanks().alias("content"))
    extremes = contents.groupBy(F.sha2("content", 256).alias("text_sha256")).agg(F.min("content").alias("first"), F.max("content").alias("last"))
    return extremes.where("first <> last").count()


def copy_groups(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are copies when they are equal without ASCII white space; null counts
    as empty, so all empty texts form one group. The row with the most code
    points, then the smallest ``doc_id``, is kept. Rows without an identifier
    are members of their group but are kept only if no other row can be. Rows
    that repeat an identifier and its text are all reported as kept or dropped
    together. Other columns are ignored. An empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    folder = new_work_dir(spark, "copy-digests")
    documents.select(
        "doc_id", F.char_length(whole_text()).cast("long").alias("n_chars"), F.sha2(without_blanks(), 256).alias("text_sha256")
    ).write.parquet(folder)
    digests = spark.read.parquet(folder)
    groups = _content_groups(spark, folder, digests.schema)
    members = digests.join(groups, "text_sha256")
    if differing := _differing_groups(documents):
        raise ValueError(f"{differing} SHA-256 digests stand for different texts")
    return members.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy groups of the ``documents`` table."""
    return copy_groups(spark, corpus_table(spark, tables_dir, "documents"))


#: DuckDB statement of the same result over a view ``documents``.
DOCUMENT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, coalesce(text, '') AS t,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept,
       text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY length(t) DESC, doc_id)
"""
