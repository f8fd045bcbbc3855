"""Find license statements in documents by diagonal voting on word pairs, with SQL functions only.

All pairs of neighbouring words are joined to the positions at which license
templates hold the same pair.  Pairs on one diagonal (place in the document
less place in the template) vote for one occurrence.  Neighbouring diagonals,
where a few words were added or left out, are merged.  A run of votes that
covers most of the template is then compared with it word by word: it must hold
the template's words that tell licenses apart, and no others of that kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Phrases that are reported wherever their words stand one after another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual wording of license notices, and the license that each names.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by nd 4 0": "cc-by-nd-4.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    # Names of licenses, which most other notices and the licenses' own headings hold.
    "mit license": "mit",
    "apache license version 2 0": "apache-2.0",
    "apache license 2 0": "apache-2.0",
    "apache 2 0": "apache-2.0",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "gnu general public license version 3": "gpl-3.0",
    "gnu general public license v3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2 0": "mpl-2.0",
    "mozilla public license 2 0": "mpl-2.0",
}

#: Words that tell licenses apart, as numbers do.
TELLING = ("nc", "sa", "nd", "lesser", "library", "affero", "gnu", "apache", "mit", "mozilla")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> F.Column:
    """Words of a text column: digits, letters and characters outside ASCII, with A-Z lower-cased; null has none."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def telling_places(words: list[str]) -> list[int]:
    """Places of a template's words that a statement must hold.  A last 0 may be left out, as in "version 2"."""
    places = [k for k, word in enumerate(words) if word in TELLING or word.isdigit()]
    return places[:-1] if words[-1] == "0" else places


def template_pairs(docs: DataFrame, phrases: dict[str, str], templates: dict[str, str]) -> DataFrame:
    """One row per pair of neighbouring words of every phrase and template."""
    rows = [
        (number, label, exact, len(words) - 1, [] if exact else telling_places(words), place, *words[place : place + 2])
        for number, (text, label, exact) in enumerate(
            [(t, x, True) for t, x in phrases.items()] + [(t, x, False) for t, x in templates.items()]
        )
        for words in [text.split()]
        for place in range(len(words) - 1)
    ]
    names = "template int, label string, exact boolean, pairs int, telling array<int>, template_place int, t_word string, t_next string"
    return docs.sparkSession.createDataFrame(rows, names).withColumn("t_hash", F.xxhash64("t_word", "t_next"))


#: Every telling word of the template is part of a pair that voted.
HOLDS_TELLING = "forall(telling, x -> array_contains(seen, x) or array_contains(seen, x - 1))"
#: A telling word that is part of no such pair stands inside the statement, or right behind one whose end is missing.
HOLDS_OTHERS = f"""exists(spans, span -> exists(
    filter(transform(span.after, (word, k) -> struct(word, span.place + 2 + k as at)), x ->
        x.word rlike '^([0-9]+|{"|".join(TELLING)})$'),
    x -> x.at <= last_word + if(array_contains(seen, pairs - 1), 0, 1)
        and not exists(spans, other -> x.at in (other.place, other.place + 1))))"""


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    drift: int = 2,
    min_percent: int = 80,
) -> DataFrame:
    """Every statement found in ``docs`` (doc_id, text): doc_id, label, exact, first_word, last_word and score.

    Phrases must match word for word.  Templates may have words added or left
    out: diagonals up to ``drift`` apart are merged, and at least
    ``min_percent`` percent of the template's pairs must occur.  None of the
    missing ones may hide another license: all numbers and ``TELLING`` words of
    the template must be there, and none may stand between its words.  Null and
    empty texts have no statements.  Phrases and templates need two words or more.
    """
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words_of("text").alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("word"), F.expr("slice(words, 2, size(words))").alias("next"))
    rolled = words.where(F.size("words") > 1).select("doc_id", "words", F.posexplode(pairs).alias("place", "pair"))
    rolled = rolled.select("doc_id", "words", "place", F.col("pair.word").alias("word"), F.col("pair.next").alias("next"))
    known = F.broadcast(template_pairs(docs, phrases, templates))  # as many rows as the templates have words
    same = (F.xxhash64("word", "next") == F.col("t_hash")) & (F.col("word") == F.col("t_word")) & (F.col("next") == F.col("t_next"))
    votes = rolled.join(known, same).withColumn("diagonal", F.col("place") - F.col("template_place"))
    # Two votes of a statement have at most so many words between them.
    between = F.when(F.col("exact"), 0).otherwise(F.expr(f"pairs * {100 - min_percent} div 100 + {drift}")).cast("int")
    votes = votes.withColumn("after", F.slice("words", F.col("place") + 3, between))
    kinds = ["doc_id", "template", "label", "exact", "pairs", "telling"]
    diagonals = votes.groupBy(*kinds, "diagonal").agg(
        F.collect_set("template_place").alias("seen"),
        F.collect_list(F.struct("place", "after")).alias("spans"),
        F.min("place").alias("first_word"),
        F.max("place").alias("last_word"),
    )
    beside = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(beside) > F.when(F.col("exact"), 0).otherwise(drift)
    runs = diagonals.withColumn("run", F.coalesce(apart, F.lit(True)).cast("int"))
    merged = runs.withColumn("run", F.sum("run").over(beside)).groupBy(*kinds, "run").agg(
        F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"),
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.min("first_word").alias("first_word"),
        F.expr("max(last_word) + 1").alias("last_word"),
    )
    needed = F.when(F.col("exact"), 100).otherwise(min_percent)
    found = merged.withColumn("votes", F.size("seen")).where(100 * F.col("votes") >= needed * F.col("pairs"))
    found = found.where(F.col("exact") | (F.expr(HOLDS_TELLING) & ~F.expr(HOLDS_OTHERS)))
    return found.select("doc_id", "label", "exact", "first_word", "last_word", (F.col("votes") / F.col("pairs")).alias("score"))


def license_report(docs: DataFrame, statements: DataFrame) -> DataFrame:
    """One row per document with its phrases' places, its labels and its best score (0 without any statement).

    ``n_base`` counts the places of phrases; ``first_word`` and ``last_word``
    are the smallest and largest word at which one starts.  ``base_labels`` has
    the phrases' labels, ``labels`` all of them, distinct and sorted.
    """
    exact, start = F.col("exact"), F.when(F.col("exact"), F.col("first_word")).cast("long")
    joined = lambda label: F.array_join(F.sort_array(F.collect_set(label)), ",")
    found = statements.groupBy("doc_id").agg(
        F.count(start).alias("n_base"),
        F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        joined(F.when(exact, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.size(words_of("text")).cast("long").alias("n_words"))
    return counted.join(found, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
