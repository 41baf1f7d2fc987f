"""Lines that many documents repeat, dropped from all but the last document that holds them.

Only hashes travel: they are partitioned by range and sorted by document and
position, so that one pass meets the occurrences of a line together, however
many there are. The result is a compressed bitmap per document of the lines to
drop, which a reader applies to its own copy of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.corpus import BLANKS, ascii_lower, corpus_table, whole_text

#: Shorter lines are never dropped; code points after stripping.
MIN_CHARS = 20
#: A line must occur in so many documents to be dropped.
MIN_DOCUMENTS = 3


def _occurrences(documents: DataFrame, min_chars: int) -> DataFrame:
    """Two hashes of each long enough line's key, its document and its position."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split(whole_text(), "\n")).alias("position", "line"))
    stripped = F.btrim("line", F.lit(BLANKS))
    return (
        lines.select("doc_id", "version", "position", stripped.alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select("doc_id", "version", "position", ascii_lower(F.col("line")).alias("key"))
        .select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"), "doc_id", "version", "position")
    )


def repeated_line_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, version, n_dropped, dropped`` of each document that loses lines.

    ``dropped`` maps ``position div 64`` to the bits of the lines to drop in
    that stretch; stretches without one are left out. ``version`` is the hash
    of the text the bitmap belongs to. Null texts count as empty. Rows without
    a ``doc_id`` are left whole and count for no line. Rows that repeat an
    identifier count as one document.
    """
    identified = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    ranged = (
        _occurrences(identified, min_chars)
        .repartitionByRange("hash", "hash2", "doc_id")
        .sortWithinPartitions("hash", "hash2", "doc_id", "position")
    )
    by_document = ranged.groupBy("hash", "hash2", "doc_id").agg(F.collect_set(F.struct("version", "position")).alias("places"))
    repeated = (
        by_document.groupBy("hash", "hash2")
        .agg(F.count(F.lit(1)).alias("n_documents"), F.max("doc_id").alias("last_id"))
        .where(F.col("n_documents") >= min_documents)
        .drop("n_documents")
    )
    dropped = by_document.join(repeated, ["hash", "hash2"]).where("doc_id < last_id").select("doc_id", F.inline("places"))
    stretches = dropped.groupBy("doc_id", "version", F.shiftright("position", 6).alias("stretch")).agg(
        F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits")
    )
    return stretches.groupBy("doc_id", "version").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"), F.map_from_entries(F.collect_list(F.struct("stretch", "bits"))).alias("dropped")
    )


def without_repeated_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``documents`` with ``text`` rebuilt from the lines that stay, plus ``n_lines`` and ``n_dropped``."""
    marks = bitmaps.select(F.col("doc_id").alias("marked_id"), F.col("version").alias("marked_version"), "n_dropped", "dropped")
    lines = F.split(whole_text(), "\n")
    stays = lambda line, i: F.coalesce(
        F.getbit(F.element_at("dropped", F.shiftright(i, 6)), i % 64) == 0, F.lit(True)
    )
    return (
        documents.join(marks, (F.col("doc_id") == F.col("marked_id")) & (F.xxhash64("text") == F.col("marked_version")), "left")
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", F.coalesce("n_dropped", F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("dropped").isNull(), whole_text()).otherwise(F.array_join(F.filter(lines, stays), "\n")))
        .drop("marked_id", "marked_version", "dropped")
    )


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row of ``documents``: lines, dropped lines and a digest of the text that stays."""
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = without_repeated_lines(documents, repeated_line_bitmaps(documents))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: DuckDB statement of the same result over a view ``documents``.
LINE_REPEATS_SQL = r"""
WITH l AS (
  SELECT doc_id, unnest(s) AS line, generate_subscripts(s, 1) AS pos
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS s FROM documents)
), k AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM l
), r AS (
  SELECT key, max(doc_id) AS last_id FROM k WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), m AS (
  SELECT k.*, coalesce(k.doc_id < r.last_id, false) AS gone FROM k LEFT JOIN r USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM m GROUP BY doc_id
"""
