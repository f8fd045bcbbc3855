"""Corpus operators against plain definitions of their results, on random texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from pvflow.llm import chat, jobs, language_id, license_scan, pieces, quality, textcols, warc

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "\n\n", "é", "日本", "A\x00b", "word " * 40_000]


def mixed(seed, count, parts, most):
    pick = random.Random(seed)
    return [*ODD, *("".join(pick.choices(parts, k=pick.randrange(most))) for _ in range(count))]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_pieces_are_the_best_segmentation():
    vocabulary = pieces.vocabulary(MODEL)
    scores = {plain: value[2] for plain, value in vocabulary.automaton.items()}
    by_number = {value[0]: value[2] for value in vocabulary.automaton.values()}
    texts = [x for x in mixed(1, 300, "the ing  abstr.,e", 30)[len(ODD) :] if x]
    ids, counts = vocabulary.encode(textcols.texts(pa.array(texts)))
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        text, best = f" {text}", [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[k] + scores[text[k:end]] for k in range(end) if text[k:end] in scores))
        assert math.isclose(sum(by_number[x] for x in found.tolist()), best[-1])


def test_forward_sum_covers_every_segmentation():
    vocabulary = pieces.vocabulary(MODEL)
    numbers = {plain: value[0] for plain, value in vocabulary.automaton.items()}
    logs = np.random.default_rng(2).uniform(-9, -1, vocabulary.size + 1)

    def likelihood(text):
        """The sum over all ways to split the text; characters that are no piece count as one unknown piece."""
        if not text:
            return 1.0
        heads = [(k, numbers.get(text[:k], vocabulary.size if k == 1 else None)) for k in range(1, len(text) + 1)]
        return sum(math.exp(logs[number]) * likelihood(text[k:]) for k, number in heads if number is not None)

    texts = ["a", "the", " then", "\U0001f600in", "there is", "͸", "ing the"]
    docs = textcols.texts(pa.array(texts))
    lattice = language_id.Lattice(vocabulary, docs.data, docs.bounds[:-1], docs.bounds[1:])
    found = lattice.sums(logs[lattice.piece][:, None])[lattice.last, 0]
    np.testing.assert_allclose(found, [math.log(likelihood(x)) for x in texts])


def test_quality_counts_equal_plain_counts(spark):
    texts = mixed(3, 300, ["a", "b ", " c", "#", "$x ", "\n", "\n", "\t", "é ", " ", "<|>"], 120)
    docs = table(spark, texts)
    for row in quality.apply_rules(docs, quality.count_grams(docs, docs.limit(5).select("doc_id"))).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = text.split("\n")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = {}
        for window in windows:
            times[window] = times.get(window, 0) + 1
        repeated = {k + j for k, window in enumerate(windows) if times[window] > 1 for j in range(3)}
        seen, repeats = set(), 0
        for line in lines:
            repeats += bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in seen
            seen.add(line)
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(repeated), failed)
        assert tuple(row[x] for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected
        assert not (failed and row["kept"])


def test_license_phrases_at_every_place(spark):
    texts = mixed(4, 300, ["CC", " by", "-", " ", "general ", "Public ", "license", ", ", "all rights ", "reserved", " é"], 25)
    texts.append("cc by " * 20_000)
    docs = table(spark, texts)
    found = license_scan.license_report(docs, license_scan.scan_licenses(docs)).collect()
    assert len(found) == len(texts)
    for row in found:
        lowered = re.sub("[A-Z]", lambda x: x[0].lower(), texts[row["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [
            (k, label)
            for phrase, label in license_scan.PHRASES.items()
            for size in [len(phrase.split())]
            for k in range(len(words))
            if words[k : k + size] == phrase.split()
        ]
        starts = [k for k, _ in places]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))


def test_chat_digests_equal_plain_ones(spark):
    # Made-up turns that hold control strings and escapes.
    parts = ["<|end|>", "<|start|>", "</s>", "[INST]", "[/INST]", "~", "~1", "~0", "<", "|", " ok", "\n", "é"]
    texts, pick = mixed(5, 200, parts, 12), random.Random(6)
    rows = [(k // 4, k % 4, pick.choice(["user", "assistant", "system"]), text) for k, text in enumerate(texts)]
    given = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r["conv_id"]: r for r in jobs.chat_digests(given).collect()}
    assert set(found) == {row[0] for row in rows}
    for conv_id, row in found.items():
        turns = [(role, text or "") for conv, _, role, text in rows if conv == conv_id]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert row["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (len(turns), len(loss), sha(loss))


def test_tables_without_rows(spark, tmp_path):
    docs = table(spark, ["x"]).where("false")
    assert pieces.decode_pieces(pieces.encode_pieces(docs, MODEL), MODEL).count() == 0
    assert license_scan.license_report(docs, license_scan.scan_licenses(docs)).count() == 0
    turns = docs.select(F.col("doc_id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), chat.text_parts(F.col("text")).alias("parts"))
    assert chat.conversation_digests(chat.format_conversations(turns)).count() == 0
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
    assert warc.read_archive(warc.write_archive(spark, pages)).count() == 0
    docs.withColumn("lang", F.lit("en")).write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select(F.col("doc_id").cast("string").alias("item_id"), "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
