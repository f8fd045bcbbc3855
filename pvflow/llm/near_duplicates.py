"""Exact Jaccard join of documents on their word n-grams, with pivots and the triangle inequality.

Documents are points of a metric space: the distance of two sets of n-grams is
one minus their Jaccard similarity.  Two close documents must share several of
the first n-grams of each, in any fixed order of all n-grams.  Every n-gram
there that documents share names a pivot document.  Documents gather in the
regions of the pivots that their n-grams name, so close documents always meet
in a region; those that share too few n-grams have no close document at all.  A region is
parted into the Voronoi cells of a few of its documents; documents that the
triangle inequality can't keep apart from a neighbouring cell are copied into
it, and each cell is joined in the same way until it is small.

Common n-grams come last in the order, so a passage that thousands of unlike
documents share brings none of them together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvflow.llm.components import connected_components
from pvflow.llm.storage import stored
from pvflow.llm.textcols import LOWER, NOT_SPACE, Texts, distinct_hashes, find_words, hash_spans, ragged, shingle_hashes, slices, texts

#: N-grams in more than this share of the documents are common.
COMMON_SHARE = 0.0002
#: Documents of a region that one task compares; larger regions are dealt out in pairs of groups.
GROUP_DOCS = 1_000
CELL_DOCS = 64
#: Close documents share at least this percentage of the smaller one's n-grams among the first n-grams of both.
SHARED_PERCENT = 10
PIVOTS = 8

_COMMON_BIT = np.uint64(1 << 63)
_SIGNATURES = "doc_id long, n_shingles long, digest binary, first array<long>"


def shingle_sets(column: pa.Array, size: int, common: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams in the fixed order of all n-grams: rare before common, then by hash.

    A text with fewer words than ``size`` has its whole sequence as its only
    n-gram; one without words has none.
    """
    docs = texts(column)
    docs = Texts(LOWER[docs.data], docs.bounds)
    words = find_words(docs, NOT_SPACE)
    hashes = hash_spans(docs.data, words.starts, words.ends)
    shingles = _ordered(shingle_hashes(hashes, size), common)
    starts = np.searchsorted(words.doc, np.arange(len(docs.bounds))).tolist()
    for a, b in zip(starts, starts[1:]):
        if b - a >= size:
            yield np.unique(shingles[a : b - size + 1])
        else:
            yield _ordered(shingle_hashes(hashes[a:b], b - a), common) if b > a else shingles[:0]


def _ordered(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Clear the highest bit of rare n-grams' hashes and set that of common ones."""
    shingles = shingles & ~_COMMON_BIT
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        shingles |= np.where(common[at] == shingles, _COMMON_BIT, np.uint64(0))
    return shingles


def common_shingles(docs: DataFrame, size: int, share: float = COMMON_SHARE) -> np.ndarray:
    """Hashes of n-grams that occur in more than about ``share`` of all documents.

    Tasks report n-grams that occur more than once in a few megabytes of text,
    and the reports are added up over the corpus.  The list has at most
    (mean n-grams per document / share) entries, however large the corpus is.
    It only sets the order of n-grams, so the join is exact whatever it holds.
    """
    counts = docs.select("text").mapInArrow(partial(_repeated, size), "shingle long, times long").groupBy("shingle")
    counts = counts.agg(F.sum("times").alias("times"))
    n_docs = docs.count()
    found = counts.where(F.col("times") > max(share * n_docs, 8.0)).select("shingle")
    return np.sort(found.toArrow().column("shingle").to_numpy()).astype(np.uint64)


def _repeated(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch):
            sets = list(shingle_sets(rows.column("text"), size, np.empty(0, np.uint64)))
            found, _, which = distinct_hashes(np.concatenate(sets))
            times = np.bincount(which, minlength=len(found))
            kept = times > 1
            yield pa.RecordBatch.from_arrays([pa.array(found[kept].astype(np.int64)), pa.array(times[kept])], ["shingle", "times"])


def _signatures(size: int, percent: int, common: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size and digest of each document, and the n-grams of which close documents must share one.

    Sets with a similarity of at least t differ in at most (1 - t) n n-grams, so
    among their first (1 - t) n + c they share c or more.
    """
    for batch in batches:
        for rows in slices(batch):
            sets = list(shingle_sets(rows.column("text"), size, common))
            n = np.array([len(x) for x in sets], np.int64)
            first = np.where(n > 0, (100 - percent) * n // 100 + n * SHARED_PERCENT // 100 + 1, 0)
            cuts = np.concatenate([[0], np.cumsum(first)]).astype(np.int32)
            heads = np.concatenate([x[:k] for x, k in zip(sets, first)]).astype(np.int64)
            digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(n),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(heads)),
                ],
                ["doc_id", "n_shingles", "digest", "first"],
            )


class Sets:
    """Non-empty sets of small numbers, one after another."""

    def __init__(self, items: np.ndarray, sizes: np.ndarray):
        self.items, self.sizes, self.starts = items, sizes, np.cumsum(sizes) - sizes

    def members(self, one: int) -> np.ndarray:
        return self.items[self.starts[one] : self.starts[one] + self.sizes[one]]

    def part(self, which: np.ndarray) -> Sets:
        return Sets(ragged(self.items, self.starts[which], self.sizes[which]), self.sizes[which])

    def shared(self, members: np.ndarray, first: int = 0) -> np.ndarray:
        """How many of ``members`` each set has, from the set numbered ``first`` on."""
        begin = self.starts[first]
        items = self.items[begin:]
        marked = np.zeros(max(items.max(), members.max()) + 1, bool)
        marked[members] = True
        return np.add.reduceat(marked[items], self.starts[first:] - begin, dtype=np.int64)


class Region:
    """Documents of a region, compared by their sets of n-grams; finds components and counts links.

    ``pivots`` has each document's pivots up to the region's own.  Two documents
    that share an earlier one are compared in that one's region, not here.
    """

    def __init__(self, grams: Sets, pivots: Sets, copies: np.ndarray, percent: int):
        self.grams, self.pivots, self.copies, self.percent = grams, pivots, copies, percent
        self.root, self.links = np.arange(len(copies)), np.zeros(len(copies), np.int64)

    def link(self, one: int, others: np.ndarray) -> None:
        """Count links between one document and all of the others, and join their components."""
        self.links[one] += self.copies[others].sum()
        self.links[others] += self.copies[one]
        roots = np.unique(self.root[np.append(others, one)])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]

    def distances(self, docs: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        grams, sizes = self.grams.part(docs), self.grams.sizes
        both = np.stack([grams.shared(self.grams.members(p)) for p in pivots], axis=1)
        return 1 - both / (sizes[docs][:, None] + sizes[pivots] - both)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link every document of ``left`` with all close later ones of ``right``, cell by cell."""
        if min(len(left), len(right)) > CELL_DOCS:
            pivots = right[:: -(-len(right) // PIVOTS)]
            own, distance = self.distances(left, pivots).argmin(axis=1), self.distances(right, pivots)
            reach = 2 * (1 - self.percent / 100) + 1e-9  # beyond this no document of the other cell can be close
            near = distance <= distance.min(axis=1, keepdims=True) + reach
            cells = [(left[own == k], right[near[:, k]]) for k in range(len(pivots))]
            if sum(len(a) * len(b) for a, b in cells) < len(left) * len(right):
                for cell in cells:
                    self.join(*cell)
                return
        if not len(left) or not len(right):
            return
        grams, pivots = self.grams.part(right), self.pivots.part(right)
        for one, first in zip(left.tolist(), np.searchsorted(right, left, side="right").tolist()):
            if first == len(right):
                continue
            here = pivots.shared(self.pivots.members(one), first) == 1  # no pivot but the region's own
            if here.any():
                both = grams.shared(self.grams.members(one), first)
                close = 100 * both >= self.percent * (self.grams.sizes[one] + grams.sizes[first:] - both)
                if (close & here).any():
                    self.link(one, right[first:][close & here])


def _region_join(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    def join(table: pa.Table) -> pa.Table:
        return _join_region(size, percent, table)

    return join


def _join_region(size: int, percent: int, table: pa.Table) -> pa.Table:
    """Each linked document with the first of its component in the region and the number of its links found here."""
    table = table.sort_by([("group", "ascending"), ("doc_id", "ascending")])
    sets = list(shingle_sets(table.column("text").combine_chunks(), size, np.empty(0, np.uint64)))
    table = table.filter(pa.array([len(x) > 0 for x in sets]))  # a repeated id may have an empty text too
    sets = [x for x in sets if len(x)]
    pivot, low, high = (table.column(x)[0].as_py() for x in ("pivot", "low", "high"))
    ids, group, copies = (table.column(x).to_numpy() for x in ("doc_id", "group", "copies"))
    named = table.column("pivots").combine_chunks()
    counts, named = pc.list_value_length(named).to_numpy(), named.flatten().to_numpy()
    upto = np.add.reduceat(named <= pivot, np.cumsum(counts) - counts, dtype=np.int64)
    numbers = lambda values: distinct_hashes(values.astype(np.uint64))[2]
    grams = Sets(numbers(np.concatenate(sets)), np.array([len(x) for x in sets]))
    region = Region(grams, Sets(numbers(named[named <= pivot]), upto), copies, percent)
    region.join(np.flatnonzero(group == low), np.flatnonzero(group == high))
    linked = region.links > 0
    return pa.table({"a": ids[linked], "b": ids[region.root[linked]], "links": region.links[linked]})


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Join documents whose sets of ``size``-word n-grams have a Jaccard similarity of at least ``percent`` percent.

    Words end at ASCII white space, with A-Z lower-cased.  Texts with fewer
    words are one n-gram; null texts and texts without words have none and are
    linked with nothing.  Returns doc_id, ``n_shingles`` and ``component_id``,
    the smallest doc_id that links lead to, itself included, and ``n_links``,
    the number of other documents that are close to this one.  Equal texts are
    linked.  Other columns are ignored.  Link counts need distinct doc_ids.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    common = common_shingles(docs, size)
    signatures = stored(spark, docs.mapInArrow(partial(_signatures, size, percent, common), _SIGNATURES), "signatures")
    # Equal sets are one point of the space; the document with the smallest id stands for them.
    classes = signatures.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    points = signatures.where("n_shingles > 0").join(classes, ["digest", "doc_id"])
    smaller = F.ceil(F.col("n_shingles") * percent / 100)  # size of the smallest set that can be close
    needed = F.floor(smaller * SHARED_PERCENT / 100) + 1
    keys = points.select("doc_id", "copies", needed.alias("needed"), F.explode("first").alias("shingle"))
    same = Window.partitionBy("shingle")
    shared = keys.withColumns({"pivot": F.min("doc_id").over(same), "last": F.max("doc_id").over(same)}).where("pivot < last")
    named = stored(spark, shared.groupBy("doc_id", "copies", "needed", "pivot").agg(F.count("*").alias("shared")), "named-pivots")
    pivots = named.groupBy("doc_id", "copies", "needed").agg(F.sum("shared").alias("shared"), F.collect_set("pivot").alias("pivots"))
    members = pivots.where("shared >= needed").select("doc_id", "copies", "pivots", F.explode("pivots").alias("pivot"))
    # A large region is cut into groups, and every pair of groups becomes a region of its own.
    sizes = members.groupBy("pivot").agg(F.count("*").alias("docs")).where("docs > 1")
    groups = F.ceil(F.col("docs") / GROUP_DOCS).cast("int")
    member = members.join(sizes.select("pivot", groups.alias("groups")), "pivot")
    member = member.withColumn("group", F.expr("cast(pmod(xxhash64(doc_id), groups) as int)"))
    member = member.withColumn("other", F.explode(F.expr("sequence(0, groups - 1)")))
    pair = [F.least("group", "other").alias("low"), F.greatest("group", "other").alias("high")]
    regions = member.select("doc_id", "copies", "pivots", "pivot", "group", *pair)
    filled = stored(spark, regions, "regions").hint("merge").join(docs, "doc_id")  # the same plan at every size
    joined = filled.groupBy("pivot", "low", "high").applyInArrow(_region_join(size, percent), "a long, b long, links long")
    joined = stored(spark, joined, "links")
    components = connected_components(spark, joined.where("a != b").select("a", "b"))
    links = joined.groupBy(F.col("a").alias("doc_id")).agg(F.sum("links").alias("links"))
    named = classes.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(links, "doc_id", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1  # equal texts are links too
    named = named.select("digest", F.coalesce("component", "doc_id").alias("component_id"), n_links.alias("n_links"))
    found = signatures.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
    return found.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
