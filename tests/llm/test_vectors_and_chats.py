"""Whitening, hard negatives and chat transcripts against plain computations on made-up rows."""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagehand.llm.chat_format import END, TURN, format_conversations, learned_text, parse, transcript, transcript_digests
from stagehand.llm.hard_negatives import hard_negatives
from stagehand.llm.vectors import integer_vectors
from stagehand.llm.whitening import whiten

RANDOM = random.Random(11)
VECTORS = "vec_id bigint, embedding array<float>, label int, x string, n string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors, some of them equal; NULLs, an empty one and infinities; columns with clashing names."""
    centres = [[RANDOM.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = [(k, [c + RANDOM.gauss(0, 0.4) for c in centres[k % 4]], 0 if k % 3 else k % 5, "x", None) for k in range(700)]
    rows += [(1000 + k, rows[k][1], k % 5, "x", None) for k in range(60)]
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf] * 8]
    rows += [(2000 + k, v, 1, None, None) for k, v in enumerate(odd)] + [(3000, [0.0] * 8, 1, None, None), (3050, rows[0][1], None, None, None)]
    return spark.createDataFrame(rows, VECTORS)


def _whole(rows, scale, offset=0):
    good = [r for r in rows if r.embedding and all(v is not None and math.isfinite(v) for v in r.embedding)]
    return {r.vec_id: [math.floor(float(np.float32(v)) * scale) + offset for v in r.embedding] for r in good}


def test_hard_negatives_equal_a_full_search(spark, vectors):
    x = _whole(vectors.collect(), 256)
    label = {r.vec_id: r.label for r in vectors.collect() if r.label is not None}
    x = {k: v for k, v in x.items() if k in label}
    expected = set()
    for a in (k for k in x if k % 50 == 0):
        scores = {k: sum(p * q for p, q in zip(x[a], v, strict=True)) for k, v in x.items() if k != a}
        ranked = sorted(scores, key=lambda k: (-scores[k], k))
        for p in [k for k in ranked if label[k] == label[a]][:5]:
            fit = [k for k in ranked if label[k] != label[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]][:3]
            expected |= {(a, p, r + 1, k, scores[p], scores[k]) for r, k in enumerate(fit)}
    found = hard_negatives(integer_vectors(vectors, 256), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 100
    assert hard_negatives(integer_vectors(vectors.limit(0), 256), F.lit(True)).count() == 0


def test_whitening_is_exact_and_uncorrelated(spark, vectors):
    x = _whole(vectors.collect(), 64, 1_000_000)
    n, d = len(x), 8
    sums = [sum(v[i] for v in x.values()) for i in range(d)]
    centred = {k: [Fraction(n * v[i] - sums[i], n) for i in range(d)] for k, v in x.items()}
    cov = np.array([[float(sum(c[i] * c[j] for c in centred.values()) / n) for j in range(d)] for i in range(d)])
    e = np.linalg.eigvalsh(cov)[::-1]
    rows = whiten(integer_vectors(vectors, 64, 1_000_000)).toPandas()
    assert len(rows) == n * d and rows["identity_error"].max() < 1e-9
    assert {k: sum((n * c) ** 2 for c in v) for k, v in centred.items()} == dict(zip(rows["vec_id"], rows["deviation"], strict=True))
    shares = rows.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, e / np.trace(cov), rtol=1e-9)
    table = rows.pivot(index="vec_id", columns="component", values="whitened")
    plain = np.array([[float(c) for c in centred[k]] for k in table.index])
    # Each component's projections belong to an eigenvector of the covariance, whatever its sign.
    axes = np.linalg.lstsq(plain, table.to_numpy() * np.sqrt(e), rcond=None)[0]
    assert np.allclose(cov @ axes, axes * e, atol=1e-6 * e[0]) and np.allclose((axes**2).sum(axis=0), 1)


def test_whitening_of_tables_without_variance(spark):
    schema = "vec_id bigint, x array<bigint>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], schema)).count() == 0
    line = whiten(spark.createDataFrame([(1, [10**12, 1]), (2, [-(10**12), 1]), (3, None), (4, [1])], schema)).collect()
    assert [(r.component, round(abs(r.whitened), 9), r.deviation) for r in line] == [(1, 1.0, None)] * 2


# Made up for the test: turns that imitate the transcript's own marks.
TEXTS = ["plain", "", None, f"{TURN}user: hi", f"a\n{END}\n{TURN}assistant: no", f"\\{END}", f"\\\\{TURN}", "ends with \\", "#" * 9 + " x", f"\n{END}", "\\" * 5000, "é😀 " * 4000, "\n\n"]


@pytest.fixture(scope="module")
def chats(spark):
    roles = ["user", "assistant", None, "sys: tem", f"a\\{TURN}{END}", "assistant"]
    rows = [(c, k, roles[(c + k) % 6], RANDOM.choice(TEXTS), "x", "y") for c in range(80) for k in range(RANDOM.randint(1, 9))]
    rows += [(1, 0, "user", "again", "x", "y"), (1, None, "user", "early", "x", "y")]
    return spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, pieces string, written string")


def test_transcripts_read_back_as_they_were_said(spark, chats):
    formatted = format_conversations(chats).cache()
    said = {}
    for r in chats.collect():
        said.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    said = {k: [(role, text) for *_, role, text in sorted(v)] for k, v in said.items()}
    read = formatted.select("conv_id", parse(transcript(F.col("pieces"))).alias("turns"), learned_text(F.col("pieces")).alias("learned")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == said
    learned = {k: "".join(text for role, text in v if role == "assistant") for k, v in said.items()}
    assert {r.conv_id: r.learned for r in read} == learned
    for r in transcript_digests(formatted).collect():
        turns = "".join(f"{role}\n{text}\n" for role, text in said[r.conv_id])
        assert r.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest() and r.n_turns == len(said[r.conv_id])
        assert (r.loss_chars, r.loss_sha256) == (len(learned[r.conv_id]), hashlib.sha256(learned[r.conv_id].encode()).hexdigest())
    assert format_conversations(chats.limit(0)).count() == 0


def test_only_conflicting_texts_are_escaped(spark):
    rows = [(1, 0, "user", "C:\\temp # 1 < 2"), (2, 0, "user", f"say {END}")]
    got = {r.conv_id: r.t for r in format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).select("conv_id", transcript(F.col("pieces")).alias("t")).collect()}
    assert got == {1: f"{TURN}user: C:\\temp # 1 < 2\n{END}\n", 2: f"{TURN}user: say \\{END}\n{END}\n"}
