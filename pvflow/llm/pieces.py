"""Encode text to the ids of a SentencePiece vocabulary and decode ids back to the same text.

An Aho-Corasick automaton over the vocabulary reads a text once.  At each
character its output links name every piece that ends there, the longest
first, and each piece relaxes the best score of the position.  The result is
the most likely segmentation, as unigram models define it.  Characters that no
piece covers are spelled in byte pieces, so any text comes back exactly.

Unigram model files hold log probabilities.  The scores of BPE model files only
rank their merges, so a piece's log probability is taken from its rank by
Zipf's law.  The ids are valid for the model and decode to the same text, but
can differ from those that merging gives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.llm.textcols import SpanCache, Texts, ragged, slices, texts

SPACE = "▁"  # stands for a space inside pieces
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 1, 2, 3, 4, 6
_UNKNOWN_PENALTY = 10.0

#: Text and pieces handled at a time, to bound a task's memory.
SLICE_BYTES, SLICE_PIECES = 1_500_000, 400_000

PIECES = "doc_id long, text string, piece_ids array<int>"


class Vocabulary:
    """Pieces and scores of a SentencePiece model file, with the automaton that finds them in text."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError(f"{model_file} changes texts before encoding; only models that keep them are supported")
        if not model.trainer_spec.byte_fallback:
            raise ValueError(f"{model_file} has no byte pieces, so it can't encode every text")
        self.size = len(model.pieces)
        ranked = model.trainer_spec.model_type == model.trainer_spec.BPE
        self.automaton = ahocorasick.Automaton()
        self.byte_ids, spelled, scores, self.singles = [0] * 256, [], [], set()
        self.joined = np.zeros(1 << 16, bool)  # pairs of bytes that follow each other inside a piece
        for number, piece in enumerate(model.pieces):
            spell = b""
            if piece.type == _BYTE:
                self.byte_ids[int(piece.piece[1:-1], 16)] = number
                spell = bytes([int(piece.piece[1:-1], 16)])
            elif piece.type in (_NORMAL, _USER_DEFINED):
                plain = piece.piece.replace(SPACE, " ")
                score = -math.log(2 + min(-piece.score, self.size)) if ranked else piece.score
                self.automaton.add_word(plain, (number, len(plain), score))
                spell = plain.encode()
                scores.append(score)
                if len(plain) == 1:
                    self.singles.add(plain)
                self.joined[[x << 8 | y for x, y in zip(spell, spell[1:])]] = True
            elif piece.type == _UNKNOWN:
                spell = "�".encode()
            spelled.append(spell)
        self.automaton.make_automaton()
        if self.joined[0x0A00:0x0B00].any() or self.joined[0x0A::256].any() or "\n" in self.singles:
            raise ValueError(f"{model_file} has pieces with line breaks, which part texts here")
        self.unknown_score = min(scores) - _UNKNOWN_PENALTY
        self.spell_lengths = np.array([len(x) for x in spelled])
        self.spell_starts = np.cumsum(self.spell_lengths) - self.spell_lengths
        self.widths = np.array([len(x.decode(errors="ignore")) for x in spelled])  # in characters
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.cache = SpanCache(self._segment_spans)

    def segment(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of the best segmentation of a text, and where each piece ends."""
        best, chosen, widths = [float("-inf")] * (len(text) + 1), [-1] * (len(text) + 1), [1] * (len(text) + 1)
        best[0], done, singles, unknown = 0.0, 0, self.singles, self.unknown_score
        for last, (number, width, score) in self.automaton.iter(text):
            while done <= last:
                if text[done] not in singles:
                    best[done + 1] = best[done] + unknown
                done += 1
            value = best[done - width] + score
            if value > best[done]:
                best[done], chosen[done], widths[done] = value, number, width
        ids, ends, at = [], [], len(text)
        while at:
            if chosen[at] >= 0:
                ids.append(chosen[at])
                ends.append(at)
            else:
                spelled = text[at - 1].encode()
                ids += [self.byte_ids[x] for x in reversed(spelled)]
                ends += [at] * len(spelled)
            at -= widths[at]
        return ids[::-1], ends[::-1]

    def _segment_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment distinct parts in one pass, with line breaks between them, which no piece can cross."""
        sizes = ends - starts
        joined = np.insert(ragged(data, starts, sizes), np.cumsum(sizes), 0x0A).tobytes().decode()
        ids, piece_ends = self.segment(joined)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        sizes = characters[ends] - characters[starts]
        last = np.cumsum(sizes + 1) - 1
        first, upto = (np.searchsorted(np.array(piece_ends), x, side="right") for x in (last - sizes, last))
        return ragged(np.array(ids, np.int32), first, upto - first), upto - first

    def parts(self, docs: Texts) -> tuple[Texts, np.ndarray]:
        """Put the space that SentencePiece adds before every text, and find where texts can be cut.

        No piece holds the two bytes around a cut, so the best segmentation of
        a text is that of its parts.
        """
        filled = np.diff(docs.bounds) > 0
        data = np.insert(docs.data, docs.bounds[:-1][filled], 0x20)
        bounds = docs.bounds + np.concatenate([[0], np.cumsum(filled)])
        cut = np.zeros(len(data), bool)
        cut[1:] = ~self.joined[data[:-1].astype(np.uint16) << 8 | data[1:]] & ((data[1:] & 0xC0) != 0x80)
        cut[bounds[:-1][filled]] = True
        return Texts(data, bounds), np.flatnonzero(cut)

    def encode(self, docs: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in order, and the number of ids of each document."""
        docs, starts = self.parts(docs)
        ids, lengths = self.cache.values_of(docs.data, starts, np.append(starts[1:], len(docs.data))[: len(starts)])
        total = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(total[np.searchsorted(starts, docs.bounds)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each document's ids; control pieces stand for nothing."""
        lengths = self.spell_lengths[ids]
        data = ragged(self.spelling, self.spell_starts[ids], lengths).tobytes()
        cuts = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [data[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(cuts, cuts[1:])]


@cache
def vocabulary(model_file: str) -> Vocabulary:
    """One vocabulary per Python worker, so that later tasks find the words of earlier ones."""
    return Vocabulary(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every document's whole text: doc_id, text and ``piece_ids``, one row per row of ``docs``.

    Null and empty texts have no pieces.  Other columns are left out.
    """
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(partial(_encode, model_file), PIECES)


def _encode(model_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, size=SLICE_BYTES):
            ids, counts = vocabulary(model_file).encode(texts(rows.column("text")))
            cuts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], ["doc_id", "text", "piece_ids"])


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` stand for; null ids give an empty text."""
    return encoded.drop("decoded").mapInArrow(
        partial(_decode, model_file), encoded.drop("decoded").schema.add("decoded", "string")
    )


def _decode(model_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "piece_ids", SLICE_PIECES):
            lists = rows.column("piece_ids")
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            decoded = vocabulary(model_file).decode(lists.flatten().to_numpy(), counts)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(decoded, pa.string())], [*rows.schema.names, "decoded"])
