"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

Vectors of whole numbers are kept in blocks.  For every dimension a block has a
list of its rows sorted by that component.  A search reads the lists from the
end that the sign of the anchor's component prefers, scores each row that comes
up, and stops as soon as no row further down can matter any more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagehand.llm.vectors import matrix
from stagehand.session import materialise

POSITIVES = 5
NEGATIVES = 3
# A negative scores between these percentages of its positive's score.
LOWEST, HIGHEST = 50, 95
BLOCK_COMPONENTS = 1 << 20
FIRST_DEPTH = 64  # entries read from each list before the first look at the threshold; doubled each time


def threshold_search(
    anchor: np.ndarray, rows: np.ndarray, lists: np.ndarray, eligible: np.ndarray, windows: list[tuple[float, float]], wanted: int
) -> np.ndarray:
    """The scores of a block's rows, as far as they matter; minus infinity for rows never scored.

    ``lists[i]`` has the row numbers in rising order of component i.  Whatever
    has not come up yet scores at most the threshold: the anchor times the last
    values read.  Reading stops when that is strictly below the ``wanted``-th
    best score in each window (low, high), or below the window itself while it
    holds fewer.  So the first ``wanted`` rows of every window are scored, and all
    rows with equal scores.
    """
    scores = np.full(len(rows), -np.inf)
    up, down = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)  # dimensions read from the low and the high end
    if not anchor.any():
        scores[eligible] = 0
        return scores
    n, left, came = len(rows), eligible.copy(), np.zeros(len(rows), bool)

    def threshold(depth: int) -> float:
        return rows[lists[up, depth - 1], up] @ anchor[up] + rows[lists[down, n - depth], down] @ anchor[down]

    # No score in a window is above its upper end, so there is nothing to look at before the threshold is below that.
    highest = min(high for _, high in windows)
    depth, end = 0, min(FIRST_DEPTH, n)
    while depth < n:
        while end < n and threshold(end) >= highest:
            end = min(2 * end, n)
        if end < n:
            came[lists[up, depth:end]] = True
            came[lists[down, n - end : n - depth]] = True
        else:
            came[:] = True  # each list holds every row
        new = np.flatnonzero(came & left)
        left[new] = False
        # Picking rows out costs more than multiplying them all, once most have come up.
        scores[new] = rows[new] @ anchor if 4 * len(new) < n else (rows @ anchor)[new]
        if all(threshold(end) < _last_wanted(scores, low, high, wanted) for low, high in windows):
            break
        depth, end = end, min(2 * end, n)
    return scores


def _last_wanted(scores: np.ndarray, low: float, high: float, wanted: int) -> float:
    inside = scores[(scores >= low) & (scores <= high) & (scores > -np.inf)]
    return np.partition(inside, -wanted)[-wanted] if len(inside) >= wanted else low


def _first(scores: np.ndarray, ids: np.ndarray, low: float, high: float, wanted: int) -> np.ndarray:
    """Row numbers of the ``wanted`` best scores in a window; of equal scores, the smaller ids."""
    inside = np.flatnonzero((scores >= low) & (scores <= high) & (scores > -np.inf))
    if len(inside) > wanted:
        inside = inside[scores[inside] >= np.partition(scores[inside], -wanted)[-wanted]]
    return inside[np.lexsort((ids[inside], -scores[inside]))[:wanted]]


def vector_blocks(vectors: DataFrame, anchors: Column) -> DataFrame:
    """Packs ``vectors(vec_id, label, x)`` into blocks of neighbouring labels, with their sorted lists.

    One row per block: block, its ids and labels, which rows are anchors, and
    the components and lists as bytes.  A label of any size spreads over as many
    blocks as it needs.
    """
    spark = vectors.sparkSession
    d, n = vectors.agg(F.max(F.size("x")), F.count("*")).first()
    slices = max(-(-n * (d or 1) // BLOCK_COMPONENTS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    label = vectors.schema["label"].dataType

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if not filled:
            return
        table = pa.Table.from_batches(filled).combine_chunks()
        x = matrix(table["x"].chunk(0))
        lists = np.argsort(x, axis=0, kind="stable").T.astype("<i4")
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([TaskContext.get().partitionId()], pa.int32()),
                *(pa.array([table[c].to_pylist()], pa.list_(table[c].type)) for c in ("vec_id", "label", "anchor")),
                pa.array([x.astype("<i8").tobytes()], pa.binary()),
                pa.array([lists.tobytes()], pa.binary()),
            ],
            ["block", "ids", "labels", "anchors", "x", "lists"],
        )

    dealt = vectors.select("vec_id", "label", "x", anchors.alias("anchor")).repartitionByRange(slices, "label", "vec_id")
    schema = f"block int, ids array<bigint>, labels array<{label.simpleString()}>, anchors array<boolean>, x binary, lists binary"
    return materialise(dealt.mapInArrow(pack, schema), "vector-blocks")


def _unpacked(row: dict, of: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.array(row[f"{of}ids"])
    return ids, np.array(row[f"{of}labels"]), np.frombuffer(row[f"{of}x"], "<i8").reshape(len(ids), -1).astype(float)


def _anchor_groups(blocks: DataFrame) -> DataFrame:
    """The anchors of every block that has some."""

    def chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                mine = np.array(row["anchors"], bool)
                if mine.any():
                    ids, labels, x = _unpacked(row)
                    rows.append((row["block"], ids[mine].tolist(), labels[mine].tolist(), x[mine].astype("<i8").tobytes()))
            types = [batch.schema.field(c).type for c in ("block", "ids", "labels", "x")]
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, ["home", "anchor_ids", "anchor_labels", "anchor_x"])

    labels = blocks.schema["labels"].dataType.simpleString()
    return blocks.drop("lists").mapInArrow(chosen, f"home int, anchor_ids array<bigint>, anchor_labels {labels}, anchor_x binary")


def _searched(pairs: DataFrame, same_label: bool) -> DataFrame:
    """Searches each block for the anchors that meet it; the first rows per window of each anchor.

    ``pairs`` has the columns of a block and those of a group of anchors.  Where
    ``same_label`` is false, it also has ``positives`` per anchor, which set the
    windows.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                ids, labels, x = _unpacked(row)
                lists = np.frombuffer(row["lists"], "<i4").reshape(-1, len(ids))
                a_ids, a_labels, a_x = _unpacked(row, "anchor_")
                positives = {p["anchor_id"]: p["positives"] for p in row["positives"] or []}
                for a, a_label, anchor in zip(a_ids.tolist(), a_labels, a_x, strict=True):
                    if same_label:
                        found, wanted, eligible = [(None, None, -np.inf, np.inf)], POSITIVES, (labels == a_label) & (ids != a)
                    else:
                        found = [(p["id"], p["score"], -(-LOWEST * p["score"] // 100), HIGHEST * p["score"] // 100) for p in positives.get(a, [])]
                        found, wanted, eligible = [f for f in found if f[2] <= f[3]], NEGATIVES, labels != a_label
                    if not found or not eligible.any():
                        continue
                    scores = threshold_search(anchor, x, lists, eligible, [f[2:] for f in found], wanted)
                    for p, p_score, low, high in found:
                        out += [(a, p, p_score, int(ids[k]), int(scores[k])) for k in _first(scores, ids, low, high, wanted)]
            columns = zip(*out, strict=True) if out else [[]] * 5
            names = ["anchor_id", "positive_id", "positive_score", "found_id", "found_score"]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names)

    return pairs.mapInArrow(search, "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, found_score bigint")


def _ranked(found: DataFrame, per: list[str], wanted: int) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.desc("found_score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(vectors: DataFrame, anchors: Column) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that are clearly less similar.

    ``vectors(vec_id, label, x)`` holds whole numbers, as made by
    ``integer_vectors``; ``anchors`` says which rows are searched for.  A score
    is the inner product with the anchor; higher ones come first, of equal ones
    the smaller vec_id.  Positives are the first 5 other rows of the anchor's
    label.  Negatives are the first 3 rows of other labels that score from 50 to
    95 per cent of the positive; there may be fewer.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    Every anchor is held against every row, block by block.  Labels stand
    together in the blocks, so the search for positives meets only blocks that
    have the anchor's label.  Rows without a label, vec_id or ``x`` take no part,
    nor do vectors of another length than the longest.  Equal vectors are rows of
    their own; vec_id must be unique.  Scores are exact up to 2**53.  Other
    columns are dropped, and an empty table gives no rows.
    """
    vectors = vectors.where("vec_id is not null and label is not null and size(x) > 0")
    longest = vectors.agg(F.max(F.size("x"))).first()[0]
    blocks = vector_blocks(vectors.where(F.size("x") == F.lit(longest)), anchors)
    last = blocks.agg(F.max("block")).first()[0]

    groups = materialise(_anchor_groups(blocks), "anchor-groups")

    at = groups.select("home", F.explode(F.array_distinct("anchor_labels")).alias("label"))
    holds = blocks.select("block", F.explode(F.array_distinct("labels")).alias("label"))
    meetings = at.join(holds, "label").select("home", "block").distinct()
    near = groups.join(meetings, "home").join(blocks, "block").withColumn("positives", F.lit(None))
    positives = _ranked(_searched(near, same_label=True), ["anchor_id"], POSITIVES)
    one = F.struct(F.col("found_id").alias("id"), F.col("found_score").alias("score"))
    positives = positives.groupBy("anchor_id").agg(F.collect_list(one).alias("positives"))

    homes = groups.select("home", F.explode("anchor_ids").alias("anchor_id"))
    per_home = homes.join(positives, "anchor_id").groupBy("home").agg(F.collect_list(F.struct("anchor_id", "positives")).alias("positives"))
    every = groups.join(per_home, "home").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last or 0))))
    negatives = _searched(every.join(blocks, "block"), same_label=False)
    return _ranked(negatives, ["anchor_id", "positive_id"], NEGATIVES).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("found_score").alias("negative_score"),
    )
