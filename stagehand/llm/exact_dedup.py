"""Exact deduplication of a new batch against immutable snapshots, screened by binary fuse filters."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm.tables import SPACE, read_corpus
from stagehand.session import materialise

KEYS_PER_FILTER = 50_000
_MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64((seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


class BinaryFuseFilter:
    """A static set of 64-bit keys with one byte per slot and no false negatives.

    Each key owns one slot in each of three neighbouring segments; the XOR of
    the three bytes is the key's fingerprint.  About 1 in 256 other keys passes.
    """

    def __init__(self, seed: int, segment: int, slots: np.ndarray):
        self.seed, self.segment, self.slots = seed, segment, slots

    @staticmethod
    def _places(h: np.ndarray, segment: int, size: int) -> np.ndarray:
        segments = size // segment - 2
        first = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        inside = [(h >> np.uint64(s)) & np.uint64(segment - 1) for s in (0, 11, 21)]
        return np.stack([(first + np.uint64(i)) * np.uint64(segment) + x for i, x in enumerate(inside)]).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> BinaryFuseFilter:
        keys = np.unique(keys.astype(np.uint64))
        n = len(keys)
        segment = 1 << max(2, min(11, int(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
        room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 3)))
        size = segment * (int(np.ceil(room / segment)) + 3)
        for seed in range(1, 1000):
            h = _mixed(keys, seed)
            places = cls._places(h, segment, size)
            if (layers := cls._peel(places, size)) is not None:
                break
        else:
            raise RuntimeError("no seed gives a filter")
        slots, prints = np.zeros(size, np.uint8), (h >> np.uint64(56)).astype(np.uint8)
        for rows, own in reversed(layers):
            slots[own] = prints[rows] ^ np.bitwise_xor.reduce(slots[places[:, rows]], axis=0)
        return cls(seed, segment, slots)

    @staticmethod
    def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Layers of keys that have a slot of their own once the layers before are gone; None if some never do."""
        n = places.shape[1]
        count = np.bincount(places.ravel(), minlength=size)
        owners = np.bincount(places.ravel(), np.tile(np.arange(n, dtype=np.float64), 3), size).astype(np.int64)
        layers, left, single = [], n, np.flatnonzero(count == 1)
        while left:
            if not len(single):
                return None
            rows, at = np.unique(owners[single], return_index=True)
            layers.append((rows, single[at]))
            left -= len(rows)
            gone = places[:, rows].ravel()
            np.subtract.at(count, gone, 1)
            np.subtract.at(owners, gone, np.tile(rows, 3))
            gone = np.unique(gone)
            single = gone[count[gone] == 1]
        return layers

    def __contains__(self, key: int) -> bool:
        return bool(self.has(np.array([key], np.uint64))[0])

    def has(self, keys: np.ndarray) -> np.ndarray:
        h = _mixed(keys.astype(np.uint64), self.seed)
        found = np.bitwise_xor.reduce(self.slots[self._places(h, self.segment, len(self.slots))], axis=0)
        return found == (h >> np.uint64(56)).astype(np.uint8)

    def to_bytes(self) -> bytes:
        return np.array([self.seed, self.segment], "<u4").tobytes() + self.slots.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> BinaryFuseFilter:
        seed, segment = np.frombuffer(data, "<u4", 2)
        return cls(int(seed), int(segment), np.frombuffer(data, np.uint8, offset=8))


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, digest (SHA-256 of the text without white space), plain_bytes (its length) and chars (code points of the original)."""
    text = F.coalesce("text", F.lit(""))
    plain = F.regexp_replace(text, f"{SPACE}+", "")
    return docs.select(
        "doc_id",
        F.unhex(F.sha2(plain, 256)).alias("digest"),
        F.octet_length(plain).cast("bigint").alias("plain_bytes"),
        F.char_length(text).cast("bigint").alias("chars"),
    )


def _groups(rows: DataFrame) -> DataFrame:
    """One row per digest: its length, how many rows have it, and the one that stays."""
    best = F.struct(F.col("chars"), (-F.col("doc_id")).alias("before"))
    return rows.groupBy("digest", "plain_bytes").agg(F.count("*").alias("n"), F.max(best).alias("best"))


def _key(digest: str = "digest") -> F.Column:
    return F.conv(F.substring(F.hex(digest), 1, 15), 16, 10).cast("bigint")


def build_snapshot(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """An immutable snapshot of digests (from ``text_digests``): its exact groups and its filters.

    Digests are dealt to buckets of about ``KEYS_PER_FILTER`` by their own
    value.  Each digest occurs once by then, so buckets are even however many
    copies a text has.
    """
    groups = materialise(_groups(rows), "snapshot-groups")
    buckets = max(1, -(-groups.count() // KEYS_PER_FILTER))

    def build(bucket: tuple, part: pd.DataFrame) -> pd.DataFrame:
        data = BinaryFuseFilter.build(part["key"].to_numpy()).to_bytes()
        return pd.DataFrame({"bucket": [bucket[0]], "buckets": [buckets], "filter": [data]})

    keys = groups.select(_key().alias("key")).withColumn("bucket", F.col("key") % buckets)
    filters = keys.groupBy("bucket").applyInPandas(build, "bucket bigint, buckets bigint, filter binary")
    return groups, materialise(filters, "snapshot-filters")


def screen(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """Adds ``maybe``: false for digests that the snapshot surely doesn't hold.

    Each filter meets only the digests of its own bucket.
    """
    top = filters.agg(F.max("buckets")).first()[0] or 1

    def test(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(len(rows), bool)
        if len(own) and len(rows):
            found = BinaryFuseFilter.from_bytes(own["filter"].iloc[0]).has(rows["key"].to_numpy())
        return pd.DataFrame({"digest": rows["digest"], "maybe": found})

    keys = groups.select("digest", _key().alias("key")).withColumn("bucket", F.col("key") % top)
    return keys.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(test, "digest binary, maybe boolean")


def deduplicate(batch: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Finds, for every row of a new batch and a snapshot, which row with its text stays.

    Both are tables from ``text_digests``.  Texts are equal when they agree
    after white space is deleted; a NULL text counts as empty.  Of equal texts
    the longest original stays, then the smallest doc_id.

    Duplicates inside the batch are grouped first.  The snapshot's filters then
    screen one digest per group, and only positives are joined with the exact
    groups, where all bytes of the digest and the length of the text must agree.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per row
    given.  Either table may be empty.
    """
    old, filters = build_snapshot(snapshot)
    new = materialise(_groups(batch), "batch-groups")
    positive = screen(new, filters).where("maybe").select("digest")
    known = old.join(positive, "digest", "left_semi")
    first = materialise(
        new.unionByName(known).groupBy("digest", "plain_bytes").agg(F.sum("n").alias("n"), F.max("best").alias("best")),
        "kept-rows",
    )
    # Snapshot groups that no new text joined stand as they were.
    untouched = old.join(first, ["digest", "plain_bytes"], "left_anti")
    final = first.unionByName(untouched).select(
        "digest", "plain_bytes", (-F.col("best.before")).alias("keep_id"), F.col("n").alias("group_size")
    )
    final = materialise(final, "final-groups")
    return (
        snapshot.unionByName(batch)
        .join(final, ["digest", "plain_bytes"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def run_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate all documents, the later half by id arriving as a batch on a snapshot of the earlier half."""
    rows = materialise(text_digests(read_corpus(spark, folder)), "digests")
    middle = rows.agg(((F.min("doc_id") + F.max("doc_id")) / 2).alias("middle")).first()["middle"] or 0
    return deduplicate(rows.where(F.col("doc_id") > middle), rows.where(F.col("doc_id") <= middle))
