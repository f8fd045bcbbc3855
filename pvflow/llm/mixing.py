"""Mix document sources in given proportions, by systematic sampling of whole documents."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.functions.dimensions import join_summary
from pvflow.functions.ordering import running_total
from pvflow.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Expected copies are whole numbers of 1 / ONE, so that sums over any number of documents are exact.
BITS = 24
ONE = 1 << BITS


def word_count(text: str):
    """Words between ASCII white space; 0 for null.  Builds no list of the words, however long the text."""
    marks = F.regexp_replace(F.col(text), WORD, "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def source_targets(spark: SparkSession, sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """What each source gives to a mix of ``share`` times all sizes: source, documents, source_size, target.

    ``sizes`` has a source and size per document.  Sources take the weights in
    turn, in the order of their names (null last).  No target exceeds ``most``
    times its source's size; what is cut off there goes to the others by weight.
    Sources without words have target 0.
    """
    found = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    placed = running_total(found.withColumn("_one", F.lit(1)), [F.col("source").asc_nulls_last()], "_one", "_place")
    turn = F.array(*map(F.lit, weights))[((F.col("_place") - 1) % len(weights)).cast("int")]
    weighted = placed.withColumn("_weight", turn.cast("double")).withColumn("_cap", F.lit(most) * F.col("source_size"))
    sources = stored(spark, weighted.drop("_one", "_place"), "sources")
    level, held_before = 0.0, -1  # words for each unit of weight
    while True:
        held = F.col("_cap") <= F.lit(level) * F.col("_weight")
        row = sources.agg(
            F.count_if(held).alias("held"), F.sum(F.when(held, F.col("_cap"))).alias("capped"),
            F.sum(F.when(~held, F.col("_weight"))).alias("open"), F.sum("source_size").alias("all"),
        ).first()
        if row["held"] == held_before or not row["open"]:
            break
        level, held_before = (share * row["all"] - (row["capped"] or 0)) / row["open"], row["held"]
    target = F.when(held, F.col("_cap").cast("double")).otherwise(F.lit(level) * F.col("_weight"))
    return sources.select("source", "documents", "source_size", target.alias("target"))


def draw_copies(spark: SparkSession, sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How often each document comes into the mix: ``sizes`` (id, source, size) with source_size, target and copies.

    Every document of a source has the same expected copies.  They are summed
    up along the source, its largest documents first, from one random offset; a
    document is taken once for each whole number that its share crosses.  So a
    source's taken words miss its target by less than its largest document,
    and a document's copies are its expected copies rounded up or down.
    """
    expected = F.coalesce(F.round(F.try_divide("target", "source_size") * ONE), F.lit(0)).cast("long")
    targets = targets.withColumn("_expected", expected)
    ahead = running_total(targets.withColumn("_all", F.col("documents") * F.col("_expected")), [F.col("source").asc_nulls_last()], "_all", "_end")
    ahead = ahead.select(F.col("source").alias("_source"), "source_size", "target", "_expected", (F.col("_end") - F.col("_all")).alias("_start"))
    rows = join_summary(sizes, ahead, F.col("source").eqNullSafe(F.col("_source")))
    order = [F.col("source").asc_nulls_last(), F.col("size").desc(), F.col("id")]
    summed = running_total(rows, order, "_expected", "_upto")
    upto = F.col("_upto") - F.col("_start") + F.lit(random.Random(seed).randrange(ONE))
    copies = F.shiftright(upto, BITS) - F.shiftright(upto - F.col("_expected"), BITS)
    return summed.select("id", "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """The mix itself: every document of ``docs`` (text, source and any other columns) as often as it is taken.

    Null and empty texts have no words; they are taken like others of their
    source.  Repeated ids don't matter, since rows are told apart by number.
    """
    rows = stored(spark, docs.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")), "numbered-documents")
    sizes = stored(spark, rows.select("id", "row.source", word_count("row.text").alias("size")), "document-sizes")
    drawn = draw_copies(spark, sizes, source_targets(spark, sizes, weights, share, most), seed)
    taken = rows.join(drawn.where("copies > 0").select("id", "copies"), "id")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
