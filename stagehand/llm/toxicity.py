"""Toxicity by a chain of linear classifiers over character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm.tables import read_corpus, schema_with

GRAM = 6
HASH_BITS = 20
FEATURES = 400
FOLDS = 3
# Labelled documents that models are fitted on, at most; drawn by a hash of their ids.
MAX_TRAINING = 5_000
THRESHOLD = 0.5


def gram_hashes(text: str | None) -> np.ndarray:
    """Hashes of all runs of six characters of the lower-cased text, word limits included."""
    codes = np.frombuffer(f" {(text or '').lower()} ".replace("\n", " ").encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    n = len(codes) - GRAM + 1
    if n < 1:
        return np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for k in range(GRAM):
        h = (h ^ codes[k : n + k]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return (h >> np.uint64(64 - HASH_BITS)).astype(np.int64)


@dataclass
class Link:
    """One classifier: its n-grams, the weights of their log counts, of earlier probabilities, and the constant."""

    category: str
    grams: np.ndarray
    weights: np.ndarray

    def columns(self) -> np.ndarray:
        table = np.full(1 << HASH_BITS, -1, np.int16)
        table[self.grams] = np.arange(len(self.grams))
        return table


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _rows(table: np.ndarray, size: int, hashes: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
    """The inputs of a link, one row per document."""
    x = np.ones((len(hashes), size + earlier.shape[1] + 1), np.float32)
    for row, h in zip(x, hashes, strict=True):
        at = table[h]
        row[:size] = np.log1p(np.bincount(at[at >= 0], minlength=size))
    x[:, size:-1] = earlier
    return x


def _fit_link(category: str, hashes: list[np.ndarray], earlier: np.ndarray, y: np.ndarray) -> Link:
    """Picks the n-grams whose presence separates the labels best, then fits a ridge logistic regression by Newton steps."""
    seen = np.zeros((2, 1 << HASH_BITS))
    for h, label in zip(hashes, y, strict=True):
        seen[int(label), np.unique(h)] += 1
    n = np.array([max(1, (y == 0).sum()), max(1, (y == 1).sum())])[:, None]
    mean = seen.sum(0) / len(y)
    spread = np.sqrt(mean * (1 - mean) * (1 / n).sum() + 1e-12)
    score = np.where(seen.sum(0) >= 3, np.abs(seen[1] / n[1] - seen[0] / n[0]) / spread, 0)
    link = Link(category, np.sort(np.argsort(-score, kind="stable")[:FEATURES]), np.zeros(0))
    x = _rows(link.columns(), FEATURES, hashes, earlier).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(20):
        p = _logistic(x @ w)
        slope = (x.T * (p * (1 - p) + 1e-6)) @ x + np.eye(len(w))
        step = np.linalg.solve(slope, x.T @ (p - y) + w)
        w -= step
        if np.abs(step).max() < 1e-3:
            break
    link.weights = w
    return link


def _predict(link: Link, table: np.ndarray, hashes: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
    return _logistic(_rows(table, len(link.grams), hashes, earlier) @ link.weights)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], max_training: int = MAX_TRAINING) -> list[Link]:
    """Fits one classifier per category, in order, on at most ``max_training`` labelled documents.

    ``labels`` has doc_id and a 0/1 column per category; a NULL leaves the
    document out for that category only.  Each classifier also sees the probabilities of
    the categories before it.  In training these are out-of-fold predictions,
    made by models that hadn't seen the document, as they will be in use.
    Without labelled documents the chain is empty, and nothing is toxic.
    """
    marked = labels.select("doc_id", *[F.col(c).cast("int") for c in categories]).dropna(how="all", subset=categories)
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training)
    found = docs.select("doc_id", "text").join(marked, "doc_id")

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            packed = [gram_hashes(t).astype("<u4").tobytes() for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(c) for c in ("doc_id", *categories)] + [pa.array(packed, pa.binary())], ["doc_id", *categories, "grams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"`{c}` int" for c in categories) + ", grams binary"
    rows = found.mapInArrow(features, schema).toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return []
    hashes = [np.frombuffer(g, "<u4") for g in rows["grams"].to_pylist()]
    fold = np.arange(len(hashes)) % FOLDS
    earlier, chain = np.zeros((len(hashes), 0)), []
    for category in categories:
        y = rows[category].to_numpy(zero_copy_only=False).astype(float)
        if np.isnan(y).all():  # nobody has looked for it, so it counts as absent
            y[:] = 0
        known = np.flatnonzero(~np.isnan(y))
        chain.append(_fit_link(category, [hashes[i] for i in known], earlier[known], y[known]))
        if category == categories[-1]:
            break
        held = np.zeros(len(y))
        for k in range(FOLDS):
            learn, test = known[fold[known] != k], np.flatnonzero(fold == k)
            if len(learn) and len(test):
                link = _fit_link(category, [hashes[i] for i in learn], earlier[learn], y[learn])
                held[test] = _predict(link, link.columns(), [hashes[i] for i in test], earlier[test])
        earlier = np.column_stack([earlier, held])
    return chain


def score_categories(docs: DataFrame, chain: list[Link]) -> DataFrame:
    """Adds a column ``p_<category>`` per category of the chain to all of ``docs``.

    Whole texts are read.  A NULL text, or one without a letter, gets 0.
    Columns of ``docs`` with these names are replaced.
    """
    names = [f"p_{link.category}" for link in chain]
    docs = docs.drop(*names)
    schema = schema_with(docs, **dict.fromkeys(names, "double"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [link.columns() for link in chain]
        for batch in batches:
            texts = batch.column("text").to_pylist()
            hashes = [gram_hashes(t) for t in texts]
            empty = np.array([not any(map(str.isalpha, t or "")) for t in texts], bool)
            p = np.zeros((len(texts), 0))
            for link, table in zip(chain, tables, strict=True):
                p = np.column_stack([p, _predict(link, table, hashes, p)])
            p[empty] = 0
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, p.T.copy())], [*batch.schema.names, *names])

    return docs.mapInArrow(score, schema)


def label_table(spark: SparkSession, folder: str) -> DataFrame:
    """The labels with one 0/1 column per category, junk text before toxic text."""
    return read_corpus(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every category and the verdict for every document; all 0 if none is labelled."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    chain = fit_chain(docs, label_table(spark, folder), ["junk", "toxic"])
    scored = score_categories(docs, chain) if chain else docs.withColumns({"p_junk": F.lit(0.0), "p_toxic": F.lit(0.0)})
    return scored.drop("text").withColumn("is_toxic", F.col("p_toxic") >= THRESHOLD)
