"""Mixing of sources: targets by plain arithmetic, and what the draw promises, on made-up documents."""

from __future__ import annotations

import random
import re

import pytest

from pvflow.llm import jobs, mixing


def corpus(spark, folder, seed=1, count=900):
    """Documents of uneven sources: one holds a third of them, one has no words, one has no name."""
    pick = random.Random(seed)
    names = ["a", "b", "é", "empty", None, "Z", "one"]
    rows = []
    for k in range(count):
        source = "a" if k % 3 == 0 else names[k % 7]
        words = 0 if source == "empty" else min(int(pick.paretovariate(1.1) * 3), 4000)
        rows.append((k, " \x0b".join([" é"] * words) if k % 11 else None, source, 5, "clash"))
    rows.append((count, "word " * 50_000, "one", 5, "clash"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, target string")
    docs.write.parquet(f"{folder}/documents.parquet")
    return docs, rows


def targets_by_steps(sizes):
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, targets = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in sizes if s not in targets]
        left = total - sum(targets.values())
        given = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        above = [s for s in open_ if given[s] > 2 * sizes[s]]
        if not above:
            return targets | given
        targets |= {s: 2.0 * sizes[s] for s in above}


def test_mix_keeps_to_targets(spark, tmp_path):
    _, rows = corpus(spark, tmp_path)
    found = {r["doc_id"]: r for r in jobs.source_mix(spark, str(tmp_path)).collect()}
    size = {k: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for k, text, *_ in rows}
    assert {k: r["size"] for k, r in found.items()} == size
    own = {source: [k for k, _, s, *_ in rows if s == source] for source in {r[2] for r in rows}}
    targets = targets_by_steps({s: sum(size[k] for k in ids) for s, ids in own.items()})
    for source, ids in own.items():
        assert found[ids[0]]["source_size"] == sum(size[k] for k in ids)
        assert found[ids[0]]["target"] == pytest.approx(targets[source])
        assert abs(sum(found[k]["taken"] for k in ids) - targets[source]) <= max(size[k] for k in ids)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in found.values())
    again = {r["doc_id"]: r for r in jobs.source_mix(spark, str(tmp_path)).collect()}
    assert again == found


def test_mixed_documents_repeat_whole_rows(spark, tmp_path):
    docs, _ = corpus(spark, tmp_path, count=60)
    twice = docs.unionByName(docs)  # repeated ids and rows
    mixed = mixing.mixed_documents(spark, twice)
    assert mixed.columns == docs.columns
    got = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert got and set(got.values()) <= {1, 2, 3, 4}
    assert mixed.join(docs, docs.columns, "left_anti").where("text is not null and source is not null").count() == 0


def test_mix_of_an_empty_table(spark, tmp_path):
    docs, _ = corpus(spark, tmp_path / "full", count=3)
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.source_mix(spark, str(tmp_path)).collect() == []


def test_every_offset_keeps_expected_copies(spark):
    sizes = spark.createDataFrame([(k, "s", k % 9) for k in range(200)], "id long, source string, size long")
    targets = spark.createDataFrame([("s", 200, 792, 0.3 * 792)], "source string, documents long, source_size long, target double")
    for seed in range(4):
        copies = [r["copies"] for r in mixing.draw_copies(spark, sizes, targets, seed).collect()]
        assert set(copies) == {0, 1} and sum(copies) in (60, 61)
