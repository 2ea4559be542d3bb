"""Encoding text into SentencePiece pieces and back.

An Aho-Corasick automaton over the vocabulary reports, at each position of a
text, every piece that ends there (its output links lead from one to the next);
a single Viterbi pass relaxes the best score of the position with each of them.
Characters without a piece are spelled as bytes, so decoding restores every text
exactly.  The vocabulary comes from an existing model file.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

MODEL_FILE = "piece_bpe_32k.model"
# Segmented stretches of text that a worker remembers before it starts afresh.
REMEMBERED = 100_000
# Texts encoded or decoded before their results are handed on.
TEXTS_AT_ONCE = 500
# Log-probability of spelling one character as bytes: worse than any sequence of pieces.
SPELLED = -1e4
UNREACHED = float("-inf")
# Texts can be cut between letters and other characters, after spaces and around line
# breaks, when no piece of the vocabulary crosses such a place.
STRETCH = re.compile(r" *[^\W\d_¹²³¼½¾]+| *(?:[^\w \n]|[\d_¹²³¼½¾])+|\n| +")

# (text, score) of each piece id; a byte piece has bytes, a control piece None.
Vocabulary = tuple[tuple[str | bytes | None, float], ...]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Pieces and scores of a model file, by default the 32k file in ``TOKENIZER_DIR``.

    Models with merge ranks for scores (whole numbers) get log-probabilities
    that fall with the rank as word frequencies do.
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = range(model.get_piece_size())
    scores = [model.get_score(i) for i in ids]
    if all(s == int(s) for s in scores):
        order = {i: rank for rank, i in enumerate(sorted(ids, key=lambda i: (-scores[i], i)))}
        scores = [-log(2 + order[i]) for i in ids]

    def content(i: int) -> str | bytes | None:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:5], 16)])
        return None if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ")

    return tuple((content(i), s) for i, s in zip(ids, scores))


class PieceCodec:
    """Encodes and decodes with one vocabulary; every text is read as if a space stood before it."""

    def __init__(self, vocabulary: Vocabulary):
        self.byte_ids = {p[0]: i for i, (p, _) in enumerate(vocabulary) if isinstance(p, bytes)}
        if len(self.byte_ids) != 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        self.spelled = [p if isinstance(p, bytes) else (p or "").encode() for p, _ in vocabulary]
        self.automaton = ahocorasick.Automaton()
        texts = [(p, i, s) for i, (p, s) in enumerate(vocabulary) if isinstance(p, str) and p]
        for piece, i, score in texts:
            self.automaton.add_word(piece, (len(piece), i, score))
        self.automaton.make_automaton()
        self.characters = {piece for piece, _, _ in texts if len(piece) == 1}
        self.cuts = all(STRETCH.fullmatch(piece) for piece, _, _ in texts)
        self.known: dict[str, bytes] = {}

    def segment(self, text: str) -> list[int]:
        """The ids of the best-scoring segmentation of ``text``."""
        best, back = [0.0] + [UNREACHED] * len(text), [(1, -1, 0.0)] * (len(text) + 1)
        # Positions up to here have their final score; only characters without a piece need this.
        settled = len(text) if self.characters.issuperset(text) else 0
        for last, piece in self.automaton.iter(text):
            if settled < last:
                settled = self.spell(best, settled, last)
            total = best[last + 1 - piece[0]] + piece[2]
            if total > best[last + 1]:
                best[last + 1], back[last + 1] = total, piece
        self.spell(best, settled, len(text))
        ids, at = [], len(text)
        while at:
            length, piece, _ = back[at]
            if piece < 0:
                ids += [self.byte_ids[b] for b in reversed(text[at - 1].encode())]
            else:
                ids.append(piece)
            at -= length
        return ids[::-1]

    @staticmethod
    def spell(best: list[float], settled: int, upto: int) -> int:
        """Reach the positions after ``settled`` that no piece ends at by spelling their character."""
        for at in range(settled + 1, upto + 1):
            if best[at] == UNREACHED:
                best[at] = best[at - 1] + SPELLED
        return upto

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers; none for an empty text."""
        if not text:
            return b""
        known, parts = self.known, []
        for stretch in STRETCH.findall(" " + text) if self.cuts else [" " + text]:
            ids = known.get(stretch)
            if ids is None:
                ids = array("i", self.segment(stretch)).tobytes()
                if len(stretch) < 64:
                    known[stretch] = ids
            parts.append(ids)
        if len(known) > REMEMBERED:
            known.clear()
        return b"".join(parts)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(2)
def codec(vocabulary: Vocabulary) -> PieceCodec:
    """The codec of a vocabulary, built once per worker process."""
    return PieceCodec(vocabulary)


def _added(table: DataFrame, name: str, kind: T.DataType) -> tuple[list[str], T.StructType]:
    names = [c for c in table.columns if c != name]
    return names, T.StructType([*table.select(*names).schema.fields, T.StructField(name, kind)])


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _id_lists(texts: list[str | None], encoded: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
    missing = pa.array(np.array([t is None for t in texts], bool))
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)), mask=missing)


def encode_pieces(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``documents`` with ``piece_ids``, the ids of the whole ``text``.

    A NULL text has NULL ids and an empty text none.  An existing column
    ``piece_ids`` is replaced.
    """
    names, schema = _added(documents, "piece_ids", T.ArrayType(T.IntegerType()))
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(shared.value)
        for batch in _portions(batches):
            texts = batch["text"].to_pylist()
            ids = _id_lists(texts, [encoder.encode(t or "") for t in texts])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), ids], [*names, "piece_ids"])

    return documents.select(*names).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``piece_ids`` stand for (NULL for NULL)."""
    names, schema = _added(encoded, "decoded", T.StringType())
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = codec(shared.value)
        for batch in _portions(batches):
            texts = [None if ids is None else decoder.decode(ids) for ids in batch["piece_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(texts, pa.string())],
                                             [*names, "decoded"])

    return encoded.select(*names).mapInArrow(decode, schema)


def encode_and_restore(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, piece_ids, n_pieces, restored)``: the ids, and whether decoding them gives the text back.

    A NULL text has NULL ids and number and counts as restored; repeated rows
    are encoded each, other columns are not carried along.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in _portions(batches):
            texts = batch["text"].to_pylist()
            encoded = [coder.encode(t or "") for t in texts]
            restored = [coder.decode(np.frombuffer(e, np.int32).tolist()) == (t or "") for t, e in zip(texts, encoded)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _id_lists(texts, encoded), pa.array(restored, pa.bool_())],
                                             ["doc_id", "piece_ids", "restored"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    coded = texts.mapInArrow(both_ways, "doc_id long, piece_ids array<int>, restored boolean")
    return coded.select("doc_id", "piece_ids", F.when(F.col("piece_ids").isNotNull(), F.size("piece_ids")).alias("n_pieces"),
                        "restored")
