"""Sampling a corpus so that its tokens follow wanted shares of source, language and topic.

Token counts per (source, language, topic) cell are raked: scaled in turn to
the wanted total of every source, language and topic until all three hold at
once. A cell never gets more tokens than it has. Each document is then drawn
with its cell's calibrated probability, by a hash of its identifier, so that a
rerun draws the same documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.corpus import corpus_table, whole_text, written

DIMENSIONS = ("source", "lang", "topic")
#: Exponents on each value's share of all tokens: below 1 lifts rare values, 1 keeps the share.
FLATTENING = {"source": 0.7, "lang": 0.8, "topic": 1.0}
#: Share of all tokens to draw.
TOKEN_SHARE = 0.5
MAX_ROUNDS = 30
#: Raking ends once no total is further from its target than this share of it.
TOLERANCE = 1e-3


def text_topic(column: str = "text") -> Column:
    """What a text mostly holds, told by its marks: ``table``, ``link list``, ``notice``, ``noise`` or ``prose``."""
    text = whole_text(column)
    per_character = lambda mark: F.regexp_count(text, F.lit(mark)) / F.greatest(F.char_length(text), F.lit(1))
    return (
        F.when(per_character(r"\|") > 0.02, "table")
        .when(per_character("https?://") > 0.005, "link list")
        .when(per_character("[#$%&*]{3}") > 0.02, "noise")
        .when(F.contains(F.lower(text), F.lit("license")), "notice")
        .otherwise("prose")
    )


def flattened_targets(cells: DataFrame, dimension: str, exponent: float) -> DataFrame:
    """Wanted share per value of a dimension: its share of all tokens to the power ``exponent``, summing to 1."""
    totals = cells.groupBy(dimension).agg(F.sum("n_tokens").cast("double").alias("tokens")).withColumn("raised", F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(exponent))).otherwise(0.0))
    whole = totals.agg(F.sum("raised")).first()[0] or 1.0
    return totals.select(dimension, (F.col("raised") / F.lit(whole)).alias("share"))


def raked_cells(spark: SparkSession, cells: DataFrame, targets: dict[str, DataFrame], token_share: float = TOKEN_SHARE) -> DataFrame:
    """``cells`` (the dimensions and ``n_tokens``) with ``wanted``: the tokens to draw from each cell.

    ``targets`` gives ``value, share`` per dimension; a value without a target
    gets nothing. Where a target asks for more than its cells have, they give
    all they have, and the total falls short by the difference.
    """
    budget = cells.agg(F.sum("n_tokens") * F.lit(token_share)).first()[0] or 0.0
    cells = cells.withColumn("wanted", F.col("n_tokens") * F.lit(token_share))
    for dimension, shares in targets.items():
        wanted = shares.select(F.col(dimension).alias(f"{dimension}_value"), (F.col("share") * F.lit(budget)).alias(f"{dimension}_target"))
        cells = cells.join(wanted, F.col(dimension).eqNullSafe(F.col(f"{dimension}_value")), "left").drop(f"{dimension}_value")
    cells = written(spark, cells.fillna(0.0, [f"{d}_target" for d in targets]), "raking")
    furthest = None
    for _ in range(MAX_ROUNDS):
        offs = []
        for dimension in targets:
            sums = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("wanted").alias("total"))
            factor = F.when(F.col("total") > 0, F.col(f"{dimension}_target") / F.col("total")).otherwise(0.0)
            cells = (
                cells.join(sums, F.col(dimension).eqNullSafe(F.col("value")))
                .withColumn(f"{dimension}_off", F.abs(factor - 1))
                .withColumn("wanted", F.least(F.col("wanted") * factor, F.col("n_tokens").cast("double")))
                .drop("value", "total")
            )
            offs.append(F.max(f"{dimension}_off"))
        cells = written(spark, cells, "raking")
        before, furthest = furthest, cells.agg(F.greatest(*offs, F.lit(0.0))).first()[0]
        cells = cells.drop(*[f"{d}_off" for d in targets])
        if furthest < TOLERANCE or before is not None and abs(before - furthest) < TOLERANCE * TOLERANCE:
            break
    return cells.drop(*[f"{d}_target" for d in targets])


def mixed_documents(
    spark: SparkSession, documents: DataFrame, targets: dict[str, DataFrame] | None = None, token_share: float = TOKEN_SHARE, seed: int = 17
) -> DataFrame:
    """``doc_id, source, lang, topic, n_tokens, probability, selected``: one row per document.

    Tokens are words between ASCII white space. ``targets`` maps dimensions to
    tables of ``value, share``; without it, shares are flattened by
    ``FLATTENING``. Null sources, languages and identifiers are values like any
    other. A document without words costs nothing and is always selected. An
    empty table gives an empty result.
    """
    counted = written(
        spark,
        documents.select(
            "doc_id", "source", "lang", text_topic().alias("topic"), F.regexp_count(whole_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_tokens")
        ),
        "token-counts",
    )
    cells = counted.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens"))
    if targets is None:
        targets = {d: flattened_targets(cells, d, FLATTENING[d]) for d in DIMENSIONS}
    raked = raked_cells(spark, cells, targets, token_share)
    odds = raked.select(*[F.col(d).alias(f"cell_{d}") for d in DIMENSIONS], F.when(F.col("n_tokens") > 0, F.col("wanted") / F.col("n_tokens")).otherwise(1.0).alias("cell_probability"))
    same_cell = reduce(lambda a, b: a & b, [F.col(d).eqNullSafe(F.col(f"cell_{d}")) for d in DIMENSIONS])
    probability = F.when(F.col("n_tokens") == 0, 1.0).otherwise(F.col("cell_probability"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return counted.join(odds, same_cell).select("doc_id", *DIMENSIONS, "n_tokens", probability.alias("probability"), (draw < probability).alias("selected"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with its calibrated probability and whether it was drawn."""
    return mixed_documents(spark, corpus_table(spark, tables_dir, "documents"))
