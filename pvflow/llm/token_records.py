"""Token ids of a corpus in length-delimited binary record files, with an offset index for shuffled reads.

A record file holds one frame per document: the payload length (unsigned
64-bit), the masked CRC-32C of those eight bytes, the payload, and the
payload's masked CRC-32C, all little-endian.  The payload is the document id
(signed 64-bit), the width of a token id in bytes (unsigned 32-bit), and the
ids.  The index beside it lists each frame's position and the number of ids
before it in the file (unsigned 64-bit pairs), so a reader can fetch any
documents in any order.  Files follow each other in ascending document order.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.llm.storage import attempt_file, create, open_file, stored
from pvflow.llm.checksums import crc32c, masked
from pvflow.llm.textcols import SpanCache, Texts, ragged, slices, texts
from pvflow.workspace import new_run_folder

READ_BYTES = 8_000_000
_HEAD = np.dtype([("length", "<u8"), ("length_crc", "<u4"), ("doc_id", "<i8"), ("width", "<u4")])
_PREFIX, _SUFFIX = 12, 4
_PAYLOAD_HEAD = 12

FILES = "part int, file string, documents long, tokens long"
SEQUENCES = "doc_id long, start long, n_tokens long, ids_crc32 long"


class ByteLevelEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, each distinct piece of text once.

    The split pattern of byte-level BPE always starts a new unit at white
    space that follows something else, and at an ASCII symbol that follows an
    ASCII letter or digit.  Merges never cross units, so cutting there and
    encoding the distinct parts gives the ids of the whole text.

    Strings that the file declares as special tokens get their one id wherever a
    text holds them, as the tokenizers library does.  With ``special_as_text``
    they are spelled out like any other text.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool = False):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = special_as_text
        special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
        self.special = [] if special_as_text else sorted((x.encode() for x in special), key=len, reverse=True)
        words = spec["model"]["vocab"] | special
        self.width = 2 if max(words.values()) < 1 << 16 else 4
        self.n_bytes = np.zeros(max(words.values()) + 1, np.int64)
        for word, number in words.items():
            self.n_bytes[number] = len(word.encode()) if word in special else len(word)  # a character stands for a byte
        self.cache = SpanCache(self._encode)

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Parts that start with a space and don't end in one can stand one after another.
        spaced = _SPACE[data[starts]] & solid_ends(data)[ends - 1]
        order = np.concatenate([np.flatnonzero(spaced), np.flatnonzero(~spaced)])
        sizes = (ends - starts)[order]
        joined, cuts = ragged(data, starts[order], sizes).tobytes(), np.concatenate([[0], np.cumsum(sizes)])
        n = int(spaced.sum())
        at = cuts[[*range(0, n, 500), *range(n, len(order) + 1)]].tolist()
        found = self.tokenizer.encode_batch_fast(
            [joined[a:b].decode() for a, b in zip(at, at[1:])], add_special_tokens=False
        )
        ids = np.concatenate([np.array(x.ids, np.int64) for x in found])
        upto = np.searchsorted(np.cumsum(self.n_bytes[ids]), cuts[1:], side="left") + 1
        lengths = np.diff(upto, prepend=0)
        back = np.argsort(order)
        return ragged(ids, (upto - lengths)[back], lengths[back]).astype(f"<u{self.width}"), lengths[back]

    def _apart(self, docs: Texts, starts: np.ndarray) -> np.ndarray:
        """Starts of parts, with every special string a part of its own."""
        text = docs.data.tobytes()
        held = [x for x in self.special if x in text]
        if not held:
            return starts
        cut = np.zeros(len(text) + 1, bool)
        cut[starts] = True
        anywhere, end = re.compile(b"(?=(" + b"|".join(map(re.escape, held)) + b"))"), 0
        for found in anywhere.finditer(text):
            a, b = found.span(1)
            if a >= end and b <= docs.bounds[np.searchsorted(docs.bounds, a, side="right")]:  # within one text
                cut[a + 1 : b] = False
                cut[[a, b]] = True
                end = b
        return np.flatnonzero(cut[:-1])

    def encode(self, docs: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in order, and the number of ids of each document."""
        starts = self._apart(docs, unit_starts(docs))
        ends = np.append(starts[1:], len(docs.data))
        ids, lengths = self.cache.values_of(docs.data, starts, ends)
        total = np.concatenate([[0], np.cumsum(lengths)])
        at = np.searchsorted(starts, docs.bounds)
        return ids, np.diff(total[at])


_B = np.arange(256)
_SPACE = (_B == 0x20) | ((_B >= 0x09) & (_B <= 0x0D))
_LETTER = ((_B | 32) >= 0x61) & ((_B | 32) <= 0x7A) & (_B < 0x80) | (_B >= 0x30) & (_B <= 0x39)
_SYMBOL = (_B > 0x20) & (_B < 0x7F) & ~_LETTER
#: Last bytes of white space outside ASCII; the character before must be ruled out as a space.
_MAY_END_SPACE = np.isin(_B, [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_SOLID = (_B > 0x20) & ~_MAY_END_SPACE


def solid_ends(data: np.ndarray) -> np.ndarray:
    """Per byte, whether a character that ends there is surely no white space."""
    solid = _SOLID[data]
    unsure = np.flatnonzero(_MAY_END_SPACE[data])
    solid[unsure] = data[unsure - 1] == 0xC3  # letters such as \u00e0
    return solid


def unit_starts(docs: Texts) -> np.ndarray:
    """Positions at which a text can be cut without changing its ids."""
    data = docs.data
    if not len(data):
        return np.empty(0, np.int64)
    before = data[:-1]
    solid = solid_ends(before)
    cut = np.zeros(len(data), bool)
    cut[1:] = _SPACE[data[1:]] & solid | _SYMBOL[data[1:]] & _LETTER[before]
    cut[docs.bounds[:-1][np.diff(docs.bounds) > 0]] = True
    return np.flatnonzero(cut)


@cache
def byte_level_encoder(tokenizer_file: str, special_as_text: bool) -> ByteLevelEncoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    return ByteLevelEncoder(tokenizer_file, special_as_text)


def write_token_records(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 0,
    folder: str | None = None,
    special_as_text: bool = False,
) -> DataFrame:
    """Encode every document's whole text and write record files in ascending ``doc_id`` order.

    Null text counts as empty, so its sequence is the end id alone; other
    columns are ignored.  Rows that repeat a ``doc_id`` are all written.  A
    special token's string in a text, such as ``<|endoftext|>``, becomes that
    token; set ``special_as_text`` for texts that must not place control tokens.
    Returns one row per file: part (files follow each other in this order),
    file, documents and tokens.  The index has the file's name and ``.index``.
    """
    folder = folder or new_run_folder(spark, "token-records")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(spark, ordered.mapInArrow(partial(_write, folder, tokenizer_file, end_id, special_as_text), FILES), "token-files")


def _write(
    folder: str, tokenizer_file: str, end_id: int, special_as_text: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder, part = byte_level_encoder(tokenizer_file, special_as_text), TaskContext.get().partitionId()
    name = attempt_file(folder, part, ".records")
    position = documents = tokens = 0
    with create(name) as file, create(f"{name}.index") as index:
        for batch in batches:
            for rows in slices(batch):
                ids, counts = encoder.encode(texts(rows.column("text")))
                ended = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                frames, places = _frames(rows.column("doc_id").to_numpy(), ended, counts)
                file.write(frames)
                before = tokens + np.cumsum(counts) - counts
                index.write(np.stack([position + places, before], axis=1).astype("<u8").tobytes())
                position, documents, tokens = position + len(frames), documents + len(counts), tokens + int(counts.sum())
    yield pa.RecordBatch.from_pydict(
        {"part": pa.array([part], pa.int32()), "file": [name], "documents": [documents], "tokens": [tokens]}
    )


def _frames(doc_ids: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The frames of consecutive documents and where each begins."""
    width = ids.dtype.itemsize
    payload = _PAYLOAD_HEAD + counts * width
    ends = np.cumsum(_PREFIX + payload + _SUFFIX)
    starts = ends - (_PREFIX + payload + _SUFFIX)
    out = np.zeros(int(ends[-1]), np.uint8)
    head = np.zeros(len(counts), _HEAD)
    head["length"], head["doc_id"], head["width"] = payload, doc_ids, width
    sizes = np.ascontiguousarray(head["length"]).view(np.uint8)
    head["length_crc"] = masked(crc32c(sizes, np.arange(len(counts)) * 8, np.full(len(counts), 8)))
    heads, raw = head.view(np.uint8).reshape(len(counts), -1), ids.view(np.uint8)
    at = 0
    for k, (start, size) in enumerate(zip(starts.tolist(), (counts * width).tolist())):
        out[start : start + _HEAD.itemsize] = heads[k]
        out[start + _HEAD.itemsize : start + _HEAD.itemsize + size] = raw[at : at + size]
        at += size
    sums = masked(crc32c(out, starts + _PREFIX, payload)).astype("<u4").view(np.uint8).reshape(-1, _SUFFIX)
    out[(ends - _SUFFIX)[:, None] + np.arange(_SUFFIX)] = sums
    return out.tobytes(), starts


def read_frames(frames: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Check the frames that begin at ``starts`` and yield each document's id and token ids."""
    heads = frames[starts[:, None] + np.arange(_HEAD.itemsize)].copy().view(_HEAD).ravel()
    length = heads["length"].astype(np.int64)
    if (heads["length_crc"] != masked(crc32c(frames, starts, np.full(len(starts), 8)))).any():
        raise ValueError("a record's length does not match its checksum")
    ends = starts + _PREFIX + length
    sums = frames[ends[:, None] + np.arange(_SUFFIX)].copy().view("<u4").ravel()
    if (sums != masked(crc32c(frames, starts + _PREFIX, length))).any():
        raise ValueError("a record does not match its checksum")
    for head, start, end in zip(heads, starts.tolist(), ends.tolist()):
        ids = frames[start + _HEAD.itemsize : end].copy().view(f"<u{head['width']}")
        yield int(head["doc_id"]), ids


def read_token_records(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Read record files back, checking every checksum: one row per document.

    ``start`` is the number of ids of all documents before it, ``n_tokens``
    counts the end id, and ``ids_crc32`` is the CRC-32 of all ids as
    little-endian unsigned 32-bit integers.  No file gives no row.
    """
    listed = [(r["file"], r["tokens"]) for r in files.orderBy("part").collect()]  # a short row per file
    before = np.cumsum([0, *(tokens for _, tokens in listed)]).tolist()
    rows = [(file, start) for (file, _), start in zip(listed, before)]
    named = spark.createDataFrame(rows, "file string, start long").repartition(max(1, len(rows)), "file")
    return named.mapInArrow(_read, SEQUENCES)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, first in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
            with open_file(f"{name}.index") as index:
                places = np.frombuffer(index.read(), "<u8").reshape(-1, 2).astype(np.int64)
            with open_file(name) as file:
                ends = np.append(places[1:, 0], file.size())
                at = 0
                while at < len(places):
                    begin = int(places[at, 0])
                    upto = max(at + 1, int(np.searchsorted(ends, begin + READ_BYTES, side="right")))
                    file.seek(begin)
                    frames = np.frombuffer(file.read(int(ends[upto - 1]) - begin), np.uint8)
                    found = [(d, len(x), zlib.crc32(x.astype("<u4"))) for d, x in read_frames(frames, places[at:upto, 0] - begin)]
                    doc_id, count, crc = zip(*found)
                    columns = [doc_id, first + places[at:upto, 1], count, crc]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.int64()) for x in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
                    )
                    at = upto
