"""SentencePiece encoding and decoding, with very long documents encoded in parallel.

A document is cut into chunks.  A piece may reach across a cut, so what a chunk
passes on is a state: the piece that covers or ends at the cut.  Which states
lead from one cut to the next is a transfer matrix over the max-plus semiring,
with 0 for a way and minus infinity for none.  Matrices of a document combine
associatively into the one state at each cut that lies on a way from the start
to the end, and every chunk is then encoded on its own between its two states.

This is exact for a model trained by pair merging: a row of pieces is the
encoding of its text if and only if each two neighbours are the encoding of
theirs, so exactly one way exists.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm.tables import read_corpus, schema_with
from stagehand.session import materialise

CHUNK = 1 << 14
NO_WAY = -np.inf
START = (0, 0)


class PieceModel:
    """A SentencePiece model that encodes parts of a text as they stand, without a space put in front."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto()
        with open(model_file, "rb") as f:
            proto.ParseFromString(f.read())
        self.longest = max(len(p.piece) for p in proto.pieces if p.type == p.NORMAL)
        self.vocabulary = {p.piece.replace("▁", " ") for p in proto.pieces if p.type == p.NORMAL}
        self.words_apart = not any(re.search("[^ ] ", piece) for piece in self.vocabulary)
        self.whole = SentencePieceProcessor(model_proto=proto.SerializeToString())
        proto.normalizer_spec.add_dummy_prefix = False
        self.part = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.fits = lru_cache(1 << 17)(self._fits)
        self.is_piece = lru_cache(1 << 17)(self._is_piece)

    def _is_piece(self, text: str) -> bool:
        return len(text) == 1 or text in self.vocabulary and len(self.part.encode(text)) == 1

    def _fits(self, left: str, right: str) -> bool:
        return self.part.encode(left + right) == self.part.encode(left) + self.part.encode(right)

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Pieces (start, end) of ``text`` that begin before ``cut`` and end at or after it."""
        spans = ((a, b) for a in range(max(0, cut - self.longest), cut) for b in range(cut, min(len(text), a + self.longest) + 1))
        return [(a, b) for a, b in spans if self.is_piece(text[a:b])]

    def _gaps(self, text: str, low: int, high: int) -> tuple[int, int] | None:
        """The first and last gap before a word between two places, if there are any."""
        found = list(re.finditer(r"(?<=[^ ▁]) ", text[low:high]))
        return (low + found[0].start(), low + found[-1].start()) if found else None

    def transfer(self, text: str, begin: int, end: int, first: bool, last: bool) -> tuple[list, list, np.ndarray]:
        """States at both cuts of the chunk ``text[begin:end]``, seen with its surroundings, and the matrix between them."""
        entries = [START] if first else self.states(text, begin)
        exits = [(a, end) for a in range(max(0, end - self.longest), end) if self.is_piece(text[a:end])] if last else self.states(text, end)
        matrix, walks = np.full((len(entries), len(exits)), NO_WAY), []
        if self.words_apart and (gaps := self._gaps(text, begin + self.longest, end - self.longest)):
            # No piece reaches across the gap before a word, so ways in and ways out don't depend on each other.
            ways_in = [first or self._fits(text[a:b], text[b : gaps[0]]) for a, b in entries]
            ways_out = [self._fits(text[gaps[1] : a], text[a:b]) for a, b in exits]
            return entries, exits, np.where(np.outer(ways_in, ways_out), 0.0, NO_WAY)
        for i, entry in enumerate(entries):
            before = self._walk(text, entry, end, first, walks)
            walks.append(before)
            for j, (a, b) in enumerate(exits):
                if before.get(b) == a:
                    matrix[i, j] = 0
        return entries, exits, matrix

    def _walk(self, text: str, entry: tuple[int, int], end: int, first: bool, walks: list[dict]) -> dict[int, int]:
        """For each place that a row of pieces from ``entry`` can end at: where its last piece begins."""
        before, far = {entry[1]: entry[0]}, min(len(text), end + self.longest - 1)
        alike = dict.fromkeys(range(len(walks)), 0)
        for b in range(entry[1] + 1, far + 1):
            for a in range(max(entry[1], b - self.longest), min(b, end)):
                if a in before and self.is_piece(text[a:b]) and (first and a == 0 or self.fits(text[before[a] : a], text[a:b])):
                    before[b] = a
                    break
            for k in alike:
                alike[k] = alike[k] + 1 if before.get(b) == walks[k].get(b) else 0
                if alike[k] > self.longest:  # from here on both go the same way
                    before.update((x, y) for x, y in walks[k].items() if x > b)
                    return before
        return before


@lru_cache(maxsize=1)
def _model(model_file: str) -> PieceModel:
    return PieceModel(model_file)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product, which joins the ways of neighbouring stretches of text."""
    return (a[:, :, None] + b[None]).max(1, initial=NO_WAY)


def choose_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at each inner cut that lies on a way from start to end."""
    ahead = [matrices[0]]
    for m in matrices[1:-1]:
        ahead.append(product(ahead[-1], m))
    behind = [matrices[-1]]
    for m in matrices[-2:0:-1]:
        behind.append(product(m, behind[-1]))
    return [int((f.max(0) + b.max(1)).argmax()) for f, b in zip(ahead, reversed(behind), strict=True)]


def _cuts(length: int, chunk: int) -> list[int]:
    """Ends of the chunks; the last takes what is left over, so none is shorter than ``chunk``."""
    return [*range(chunk, length - chunk + 1, chunk), length]


def encode_documents(docs: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """Adds ``ids`` (array of int) to all of ``docs``: what the model's own library gives for the whole text.

    Texts of up to two chunks have only a start and an end state and are
    encoded where they lie.  Longer ones are cut into chunks of ``chunk``
    characters, which Spark spreads over tasks.  A NULL or empty text has no
    ids.  A column ``ids`` of ``docs`` is replaced.  Rows may repeat; equal long
    texts are encoded once.
    """
    if chunk < 64:
        raise ValueError("a chunk must be longer than any piece")
    docs = docs.drop("ids")
    out = schema_with(docs, ids="array<int>")
    long = F.coalesce(F.char_length("text") >= 2 * chunk, F.lit(False))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_file).whole
        for batch in batches:
            ids = model.encode([t or "" for t in batch.column("text").to_pylist()], num_threads=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32()))], [*batch.schema.names, "ids"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = _model(model_file).longest
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text, begin = f" {text}", 0
                ends = _cuts(len(text), chunk)
                for k, end in enumerate(ends):
                    left = max(0, begin - reach)
                    row = [key, k, begin - left, end - left, k == len(ends) - 1, text[left : end + reach]]
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["key", "k", "begin", "end", "last", "part"])
                    begin = end

    def transfers(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(model_file)
        for batch in batches:
            found = [model.transfer(r.part, r.begin, r.end, r.k == 0, r.last) for r in batch.itertuples()]
            yield pd.DataFrame(
                {
                    "key": batch["key"], "k": batch["k"],
                    "exits": [np.array(x, "<i4").tobytes() for _, x, _ in found],
                    "begin": batch["begin"], "end": batch["end"],
                    "matrix": [(m == 0).tobytes() for _, _, m in found],
                }
            )

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("k")
        exits = [np.frombuffer(x, "<i4").reshape(-1, 2) for x in rows["exits"]]
        matrices = [np.where(np.frombuffer(m, bool).reshape(-1, len(x)), 0.0, NO_WAY) for m, x in zip(rows["matrix"], exits, strict=True)]
        over = [int(x[s, 1]) - end for s, x, end in zip(choose_states(matrices), exits, rows["end"], strict=False)]
        return pd.DataFrame({"key": rows["key"], "k": rows["k"], "skip": [0, *over], "over": [*over, 0]})

    def between(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(model_file).part
        for batch in batches:
            ids = [model.encode(r.part[r.begin + r.skip : r.end + r.over]) for r in batch.itertuples()]
            yield pd.DataFrame({"key": batch["key"], "k": batch["k"], "ids": ids})

    short = docs.where(~long).mapInArrow(whole, out)
    giants = docs.where(long)
    chunks = giants.select(F.md5("text").alias("key"), "text").dropDuplicates(["key"]).mapInArrow(cut, "key string, k bigint, begin bigint, end bigint, last boolean, part string")
    chunks = materialise(chunks.repartition("key", "k"), "long-documents")
    matrices = chunks.mapInPandas(transfers, "key string, k bigint, exits binary, begin bigint, end bigint, matrix binary")
    states = matrices.groupBy("key").applyInPandas(combine, "key string, k bigint, skip bigint, over bigint")
    coded = chunks.join(states, ["key", "k"]).mapInPandas(between, "key string, k bigint, ids array<int>")
    joined = coded.groupBy("key").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("k", "ids"))), lambda x: x["ids"])).alias("ids"))
    return short.unionByName(giants.join(joined.withColumnRenamed("key", "_text_md5"), F.md5("text") == F.col("_text_md5")).select(*out.names))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds ``decoded``, the text that the ids stand for; a column of that name is replaced."""
    encoded = encoded.drop("decoded")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_file).whole
        for batch in batches:
            texts = model.decode(batch.column("ids").to_pylist(), num_threads=1) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema_with(encoded, decoded="string"))


def piece_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_piece_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and tell whether the text came back."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    coded = decode_documents(encode_documents(docs, piece_model_file()), piece_model_file())
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", restored.alias("restored"))
