"""Language identification by hyperdimensional profiles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm.tables import read_corpus, schema_with
from stagehand.session import materialise

SIZE = 1024
LETTERS = 512  # slots of the letter table; 0 is the gap between words
UNKNOWN = "und"


def letter_vectors() -> np.ndarray:
    """Random vectors of -1 and 1, one per letter slot and place in a trigram.

    A letter's place is bound in by permuting its vector: shifted by two, one
    and no places for the first, second and third letter.
    """
    base = np.random.default_rng(20).integers(0, 2, (LETTERS, SIZE), np.int8) * 2 - 1
    return np.stack([np.roll(base, 2 - k, 1) for k in range(3)]).astype(np.int8)


def _slots() -> np.ndarray:
    """The slot of every code point of the first plane: letters by their code, all others 0."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x10000)), bool, 0x10000)
    return np.where(letters, np.arange(0x10000) % (LETTERS - 1) + 1, 0)


def profile(text: str | None, vectors: np.ndarray, slots: np.ndarray) -> np.ndarray | None:
    """The bundle of a text's letter trigrams, of length 1; None for a text without letters.

    A trigram's vector is the product of its letters' permuted vectors; the
    bundle adds them up, weighted by the square root of how often each occurs.
    """
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), "<u4")
    at = slots[np.minimum(codes, 0xFFFF)]
    if (high := codes > 0xFFFF).any():  # rare letters, and emoji, which are none
        found, place = np.unique(codes[high], return_inverse=True)
        at[high] = np.array([c % (LETTERS - 1) + 1 if chr(c).isalpha() else 0 for c in found.tolist()])[place]
    at = at[(at > 0) | np.concatenate([[True], at[:-1] > 0])]
    if not at.any():
        return None
    grams, counts = np.unique((at[:-2] * LETTERS + at[1:-1]) * LETTERS + at[2:], return_counts=True)
    bundle = np.zeros(SIZE, np.float32)
    for k in range(0, len(grams), 4096):
        g = grams[k : k + 4096]
        bound = vectors[0][g // LETTERS**2] * vectors[1][g // LETTERS % LETTERS] * vectors[2][g % LETTERS]
        bundle += np.sqrt(counts[k : k + 4096]).astype(np.float32) @ bound.astype(np.float32)
    return bundle / max(float(np.linalg.norm(bundle)), 1e-9)


def profiles(docs: DataFrame) -> DataFrame:
    """Adds ``profile`` (16-bit floats as bytes, NULL without letters) and drops the text."""
    kept = docs.drop("text", "profile")
    columns = kept.columns

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, slots = letter_vectors(), _slots()
        for batch in batches:
            found = (profile(t, vectors, slots) for t in batch.column("text").to_pylist())
            packed = pa.array([None if p is None else p.astype("<f2").tobytes() for p in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), packed], [*columns, "profile"])

    return docs.mapInArrow(encode, schema_with(kept, profile="binary"))


def learn_prototypes(known: DataFrame) -> dict[str, np.ndarray]:
    """The bundle of each language's document profiles (lang, profile).

    Every task adds up its own documents, and Spark adds the sums place by
    place, so one language may hold most rows.  Only one vector per language
    reaches the driver.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[lang] = sums.get(lang, 0) + np.frombuffer(packed, "<f2").astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums), pa.array([v.tolist() for v in sums.values()])], ["lang", "sums"])

    parts = known.select("lang", "profile").dropna().mapInArrow(add, "lang string, sums array<double>")
    places = parts.select("lang", F.posexplode("sums")).groupBy("lang", "pos").agg(F.sum("col").alias("v"))
    rows = places.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("v")).orderBy("lang").collect()
    vectors = {r["lang"]: np.array([x["v"] for x in r["v"]]) for r in rows}
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in vectors.items()}


def predict_language(known: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Adds lang_pred, the language whose prototype is nearest by cosine, and score, that cosine, at least 0.

    ``und`` with score 0 stands for a text without letters, and for all texts
    if nothing was learned.  Of equal cosines the first language by name wins.
    """
    kept = known.drop("profile", "lang_pred", "score")
    columns = kept.columns
    names, matrix = list(prototypes), np.array(list(prototypes.values())).reshape(-1, SIZE).astype(np.float32)

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for packed in batch.column("profile").to_pylist():
                if packed is None or not names:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                cosines = matrix @ np.frombuffer(packed, "<f2").astype(np.float32)
                langs.append(names[int(cosines.argmax())])
                scores.append(float(np.clip(cosines.max(), 0, 1)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], [*columns, "lang_pred", "score"])

    return known.mapInArrow(nearest, schema_with(kept, lang_pred="string", score="double"))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_corpus(spark, folder).select("doc_id", "text", "lang", held_out.alias("held_out"))
    known = materialise(profiles(docs), "language-profiles")
    prototypes = learn_prototypes(known.where(~F.col("held_out")))
    return predict_language(known.drop("lang"), prototypes)
