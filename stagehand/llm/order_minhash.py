"""Near-duplicate documents by Order MinHash, verified by banded alignment.

Documents are rows of five-word shingles.  Each sketch takes the shingles with
the smallest hashes, keeps them in the order of the text, and hashes that row.
Repeated shingles are told apart by their occurrence number.  Texts with few
edits between them share most sketches; texts with the same shingles in another
order do not.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm.tables import read_corpus
from stagehand.operators.components import connected_components
from stagehand.session import materialise

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 20
PER_SKETCH = 4
HASHES_KEPT = 500_000
PARITY = [f"parity_{i}" for i in range(32)]
_FACTORS = np.random.default_rng(7).integers(1 << 62, dtype=np.uint64, size=SKETCHES)[:, None] * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _STEP
    return h ^ (h >> np.uint64(29))


class Shingler:
    """Turns texts into rows of 64-bit shingle hashes."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        """The shingles in text order; a text of fewer than five words has one, of all its words."""
        words = (text or "").split()
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.known) > HASHES_KEPT:
            self.known.clear()
        for w in set(words).difference(self.known):
            self.known[w] = xxhash.xxh3_64_intdigest(w)
        codes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        size = min(WORDS, len(codes))
        h = np.zeros(len(codes) - size + 1, np.uint64)
        for k in range(size):
            h = _mixed(h + codes[k : k + len(h)])
        return h


def sketch_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per sketch; none for a text without words."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    labelled = shingles.copy()
    if len(starts) < len(shingles):
        number = np.arange(len(shingles)) - np.repeat(starts, np.diff([*starts, len(shingles)]))
        labelled[order] = ranked + number.astype(np.uint64) * _STEP
    labelled = _mixed(labelled)
    values = labelled * _FACTORS
    taken = min(PER_SKETCH, len(shingles))
    lowest = np.argpartition(values, taken - 1, axis=1)[:, :taken] if taken < len(shingles) else np.tile(np.arange(taken), (SKETCHES, 1))
    lowest.sort(axis=1)
    keys = np.arange(SKETCHES, dtype=np.uint64)
    for k in range(taken):
        keys = _mixed(keys * _STEP + labelled[lowest[:, k]])
    return keys.astype(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared shingles in order (longest common subsequence) over all shingles of both texts.

    Exact where it is at least ``least``; below, it may come out smaller.  Such
    texts differ in a bounded number of shingles, so only a band around the
    diagonal is aligned, with its cells as bits of one number.
    """
    total = len(a) + len(b)
    if not total:
        return 1.0
    band = total - 2 * int(np.ceil(least * total / (1 + least) - 1e-9))
    if abs(len(a) - len(b)) > band:
        return 0.0
    short = min(len(a), len(b))
    odd = np.flatnonzero(a[:short] != b[:short])
    head = int(odd[0]) if len(odd) else short
    odd = np.flatnonzero(a[head:][::-1][: short - head] != b[head:][::-1][: short - head])
    tail = int(odd[0]) if len(odd) else short - head
    common, width = head + tail, 2 * band + 1
    places: dict[int, list[int]] = defaultdict(list)
    for i, x in enumerate(a[head : len(a) - tail].tolist()):
        places[x].append(i)
    full = row = (1 << width) - 1  # a cleared bit marks a column where the common part grows
    for j, x in enumerate(b[head : len(b) - tail].tolist()):
        if j:
            common += not row & 1
            row = row >> 1 | 1 << width - 1
        if found := places.get(x):
            match = 0
            for i in found[bisect_left(found, j - band) : bisect_right(found, j + band)]:
                match |= 1 << i - j + band
            both = row & match
            row = (row + both | row - both) & full
    common += width - row.bit_count()
    return common / (total - common)


def _sketches(docs: DataFrame) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            rows = [shingler(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(r) for r in rows], pa.int32()),
                    pa.array([xxhash.xxh3_128_digest(r.tobytes()) for r in rows], pa.binary()),
                    pa.array([sketch_keys(r) for r in rows], pa.list_(pa.int64())),
                    pa.array([(r >> np.uint64(32)).astype("<u4").tobytes() for r in rows], pa.binary()),
                    *(pa.array(p, pa.int64()) for p in np.array([parity(r) for r in rows], np.int64).reshape(-1, len(PARITY)).T),
                ],
                ["doc_id", "n", "digest", "keys", "shingles", *PARITY],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sketch,
        f"doc_id {kind}, n int, digest binary, keys array<bigint>, shingles binary, " + ", ".join(f"{c} bigint" for c in PARITY),
    )


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether each of 2,048 bins holds an odd number of the shingles, as bits of 32 numbers.

    A shingle that two texts share in equal number cancels out between them, so
    they differ in at least as many shingles as their parities in bits.
    """
    odd = np.bincount((shingles >> np.uint64(53)).astype(np.int64), minlength=64 * len(PARITY)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_near(one: str, other: str) -> Column:
    """False only for texts that differ in too many shingles to be similar."""
    differing = sum((F.bit_count(F.col(f"{one}.{c}").bitwiseXOR(F.col(f"{other}.{c}"))) for c in PARITY), F.lit(0))
    total = F.col(f"{one}.n") + F.col(f"{other}.n")
    return differing <= (1 - SIMILARITY) / (1 + SIMILARITY) * total + 1e-6


def near_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of doc_ids whose texts are similar."""
    kind = pairs.schema["a"].dataType.simpleString()

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_pylist() for c in ("left", "right"))
            near = [
                aligned_similarity(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")) >= SIMILARITY
                for x, y in zip(left, right, strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    both = pairs.join(texts.alias("other"), F.col("b") == F.col("other.doc_id")).join(
        texts.alias("one"), (F.col("a") == F.col("one.doc_id")) & _may_be_near("one", "other")
    )
    aligned = both.select("a", "b", F.col("one.shingles").alias("left"), F.col("other.shingles").alias("right"))
    return materialise(aligned.mapInArrow(align, f"a {kind}, b {kind}"), "near-links")


def _placed(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The group of every document in each of its buckets; one without links is a group of its own."""
    return shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("label", "doc_id").alias("group")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups documents linked, directly or through others, by a similarity of 0.8 or more.

    Returns doc_id, class_id (the smallest doc_id of the group), class_size and
    kept (true for that smallest one), one row per document.  Texts with equal
    words are one class, and so are all NULL and empty texts; only one of each
    class goes on.  Documents that share a sketch are first compared with the
    bucket's first document.  That settles groups of copies of any size with
    one comparison per member.  Where a bucket still holds several groups, its
    members are compared with the centre of the largest group, the text that
    shares its sketches with the most others, and then across the groups left.
    Pairs whose parities differ too much to be similar are never formed, so a
    crowded bucket costs little and loses no link.
    """
    table = materialise(_sketches(docs), "sketches")
    first = materialise(table.groupBy("digest").agg(F.min("doc_id").alias("first")), "equal-texts")
    texts = table.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    keyed = texts.select("doc_id", F.explode("keys").alias("key"))
    buckets = materialise(
        keyed.groupBy("key")
        .agg(F.min("doc_id").alias("head"), F.count("*").alias("members"))
        .where("members > 1"),
        "buckets",
    )
    shared = materialise(keyed.join(buckets, "key"), "shared-sketches")
    pairs = shared.where("doc_id <> head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = near_links(pairs, texts)
    groups = connected_components(links)

    crowds = shared.groupBy("doc_id").agg(F.sum("members").alias("crowd"))
    placed = _placed(shared, groups).join(crowds, "doc_id")
    mixed = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_ = materialise(placed.join(mixed.select("key"), "key", "left_semi"), "mixed-buckets")
    sizes = open_.groupBy("key", "group").agg(F.count("*").alias("size"), F.max_by("doc_id", F.struct("crowd", "doc_id")).alias("centre"))
    largest = sizes.groupBy("key").agg(F.max_by(F.struct("centre", F.col("group").alias("main")), F.struct("size", "group")).alias("top"))
    placed = open_.join(materialise(largest.select("key", "top.*"), "largest-groups"), "key")
    pairs = placed.where("group <> main").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    more = near_links(pairs, texts)
    if not more.isEmpty():
        links = links.unionByName(more)
        groups = connected_components(links)

    placed = _placed(open_, groups).join(texts.select("doc_id", "n", *PARITY), "doc_id")
    placed = materialise(placed, "open-buckets")
    rest = (
        placed.alias("one")
        .join(placed.alias("other"), "key")
        .where("one.doc_id < other.doc_id and one.group <> other.group")
        .where(_may_be_near("one", "other"))
        .select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b"))
        .distinct()
    )
    more = near_links(rest, texts)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    classes = first.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", F.coalesce("label", "first").alias("class_id")
    )
    members = materialise(table.select("doc_id", "digest").join(materialise(classes, "classes"), "digest"), "members")
    sizes = materialise(members.groupBy("class_id").agg(F.count("*").alias("class_size")), "class-sizes")
    return members.join(sizes, "class_id").select(
        "doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept")
    )


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_corpus(spark, folder))
