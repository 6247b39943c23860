"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

import hashlib
import io
import os
import random
import re
import tempfile
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stagehand.llm import exact_dedup, language_id, mixing, order_minhash, piece_scan, quality_ledger
from stagehand.llm import secret_scan, token_files, toxicity

SCHEMA = "doc_id bigint, text string, source string, ids string, kept string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abcdefgé") for _ in range(RANDOM.randint(2, 9))) for _ in range(400)]


def _prose(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, an empty text, copies, near copies, one very long text; two columns with clashing names."""
    base = _prose(300)
    near = base.split()
    near[150] = "changed"
    texts = [None, "", " \t\n", base, base, " ".join(near), _prose(300), "one", "one", _prose(9000), _prose(80) + "\n" + _prose(80)]
    rows = [(k, t, None if k == 2 else f"s{k % 3}", "x", None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    files = token_files.write_token_files(docs, path, tempfile.mkdtemp(), end_id=1)
    got = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
    for doc_id, text in sorted(_texts(docs).items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[doc_id].start, np.frombuffer(got[doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_files.write_token_files(docs.limit(0), path, tempfile.mkdtemp(), 1).count() == 0


def test_token_reader_fetches_wanted_frames_and_finds_damage():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, frame_bytes=64)
    rows = {k: np.arange(k * 7, dtype="<u4").tobytes() for k in range(12)}
    for k, ids in rows.items():
        writer.add(k, ids)
    writer.close()
    data = out.getvalue()
    found = list(token_files.TokenFileReader(io.BytesIO(data), len(data)).documents([3, 9]))
    assert [(d, ids) for d, _, ids in found] == [(3, rows[3]), (9, rows[9])]
    reader = token_files.TokenFileReader(io.BytesIO(data), len(data))
    reader.frames = reader.frames.copy()
    reader.frames["checksum"][0] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(reader.documents([1]))


def test_mix_meets_targets_and_caps(spark):
    rows = [(k, "hot" if k % 2 else RANDOM.choice(["a", "b", None]), RANDOM.randint(0, 50)) for k in range(2000)] + [(5000, "tiny", 3)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).toPandas()
    per = mixed.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert ((per["taken"] - per["target"]).abs() <= 1).all() and (per["target"] <= 3 * per["size"] + 1e-6).all()
    assert abs(per["target"].sum() - sum(r[2] for r in rows)) < 1e-6 and set(mixed["doc_id"]) == {r[0] for r in rows}
    assert mixed["position"].between(0, 1).all() and mixed["position"].is_monotonic_increasing
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id bigint, source string, size bigint")).count() == 0


def test_near_duplicates_of_odd_rows(docs):
    got = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10}
    assert order_minhash.near_duplicates(docs.limit(0)).count() == 0


def test_aligned_similarity_equals_common_subsequence():
    for _ in range(200):
        a = [RANDOM.randint(0, 30) for _ in range(RANDOM.randint(1, 60))]
        b = [x for x in a if RANDOM.random() > 0.05] + [RANDOM.randint(0, 30)] * RANDOM.randint(0, 3)
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        want = row[-1] / (len(a) + len(b) - row[-1])
        got = order_minhash.aligned_similarity(np.array(a, "<u4"), np.array(b, "<u4"))
        assert got == pytest.approx(want) if want >= 0.8 else got < 0.8


def test_parities_never_exceed_the_differing_shingles():
    rng = np.random.default_rng(3)
    for _ in range(200):
        pool = rng.integers(1 << 63, size=40, dtype=np.uint64)
        a, b = (rng.choice(pool, rng.integers(0, 60)) for _ in range(2))
        count_a, count_b = (Counter(x.tolist()) for x in (a, b))
        differing = (count_a - count_b).total() + (count_b - count_a).total()
        bits = sum(int(x).bit_count() for x in (order_minhash.parity(a) ^ order_minhash.parity(b)).view(np.uint64))
        assert bits <= differing and (bits - differing) % 2 == 0


def test_crowded_sketches_lose_no_link(spark):
    """Variants of one text, made up for the test, with one to nine of 120 words exchanged."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(150):
        words = [f"w{k}" for k in range(120)]
        for k in rng.choice(120, rng.integers(1, 10), replace=False):
            words[k] = f"x{rng.integers(1000)}"
        rows.append((i, " ".join(words)))
    shingles = [order_minhash.Shingler()(t) for _, t in rows]
    keys = [set(order_minhash.sketch_keys(s).tolist()) for s in shingles]
    label = list(range(150))
    for i, j in combinations(range(150), 2):
        if label[i] != label[j] and keys[i] & keys[j] and order_minhash.aligned_similarity(shingles[i], shingles[j]) >= 0.8:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    got = order_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(label))
    assert len(set(label)) > 1


def test_exact_dedup_matches_grouping(docs):
    rows, texts = exact_dedup.text_digests(docs), _texts(docs)
    plain = {d: re.sub(r"[\x20\x09-\x0d]", "", t or "") for d, t in texts.items()}
    for split in (-1, 4, 99):  # an empty snapshot, both, an empty batch
        for r in exact_dedup.deduplicate(rows.where(F.col("doc_id") > split), rows.where(F.col("doc_id") <= split)).collect():
            same = [d for d, t in plain.items() if t == plain[r.doc_id]]
            keep = min(same, key=lambda d: (-len(texts[d] or ""), d))
            digest = hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep, len(same), keep == r.doc_id, digest)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 100, 20_000])
def test_binary_fuse_filter(n):
    keys = np.random.default_rng(n).integers(1 << 62, size=n, dtype=np.uint64)
    made = exact_dedup.BinaryFuseFilter.from_bytes(exact_dedup.BinaryFuseFilter.build(keys).to_bytes())
    assert made.has(keys).all()
    assert made.has(np.arange(20_000, dtype=np.uint64)).mean() < 0.02


def test_secret_scan_removes_false_positives(spark):
    # Invented keys and order numbers.
    key = lambda: "".join(RANDOM.choice("0123456789abcdef") for _ in range(40))
    number = lambda: "".join(RANDOM.choice("0123456789") for _ in range(16))
    rows = [(k, "src", f'{_prose(5)} token = "{key()}" {_prose(3)} order {number()} {_prose(4)}') for k in range(120)] + [(900, None, None), (901, "x", "")]
    table = spark.createDataFrame(rows, "doc_id bigint, path string, text string")
    found = secret_scan.find_candidates(table).withColumn("is_secret", (F.length("value") == 40).cast("int"))
    forest = secret_scan.train_forest(found.where("doc_id < 60"))
    held = secret_scan.scan_secrets(table.where("doc_id >= 60"), forest).toPandas()
    assert len(held) == 120 and (held["is_secret"] == (held["value"].str.len() == 40)).all()


def test_quality_measures_match_plain_counts(docs):
    ledger = quality_ledger.rule_ledger(docs)
    texts = _texts(docs)
    for r in ledger.collect():
        words = re.findall(r"[^\x20\x09-\x0d]+", texts[r.doc_id] or "")
        grams = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        inside = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)} if len(words) < 1000 else None
        assert r.n_words == len(words) and (inside is None or r.n_repeat_words == len(inside))
    impact = {r["rule"]: r["n_failed"] for r in quality_ledger.ablations(ledger, quality_ledger.CURRENT).collect()}
    assert impact["few_words"] == ledger.where("n_words < 50").count()


def test_pieces_match_the_library_across_cuts(docs):
    model = piece_scan.PieceModel(piece_scan.piece_model_file())
    coded = piece_scan.decode_documents(piece_scan.encode_documents(docs.drop("ids"), piece_scan.piece_model_file(), chunk=256), piece_scan.piece_model_file())
    rows = coded.collect()
    assert len(rows) == docs.count()
    assert all(r.ids == model.whole.encode(r.text or "") and r.decoded == (r.text or "") for r in rows)


@pytest.mark.parametrize("letters", ["ab", "aab ", " ", "é猫  \n1x", "xyzthe"])
def test_transfer_matrices_find_the_only_way(letters):
    model = piece_scan.PieceModel(piece_scan.piece_model_file())
    for _ in range(15):
        text = " " + "".join(RANDOM.choice(letters) for _ in range(RANDOM.randint(130, 400)))
        ends = piece_scan._cuts(len(text), 64)
        begins = [0, *ends[:-1]]
        found = [model.transfer(text, b, e, b == 0, e == len(text)) for b, e in zip(begins, ends, strict=True)]
        states = piece_scan.choose_states([m for _, _, m in found])
        cuts = [0, *(found[k][1][s][1] for k, s in enumerate(states)), len(text)]
        ids = [i for a, b in zip(cuts[:-1], cuts[1:], strict=True) for i in model.part.encode(text[a:b])]
        assert ids == model.whole.encode(text[1:])


def test_toxicity_on_held_out_texts(spark):
    rows = [(k, _prose(60) + (" horrid wretch " if k % 3 == 0 else " ") + _prose(20), int(k % 3 == 0), k % 2) for k in range(300)]
    table = spark.createDataFrame([*rows, (998, None, None, None), (999, "", None, None)], "doc_id bigint, text string, toxic int, odd int")
    chain = toxicity.fit_chain(table, table.where("doc_id < 200").select("doc_id", "odd", "toxic"), ["odd", "toxic"])
    got = toxicity.score_categories(table, chain).where("doc_id >= 200").toPandas()
    held = got[got["doc_id"] < 300]
    assert ((held["p_toxic"] > 0.5) == (held["toxic"] == 1)).mean() > 0.97
    assert (got[got["doc_id"] >= 998]["p_toxic"] == 0).all()
    assert toxicity.fit_chain(table, table.limit(0).select("doc_id", "odd", "toxic"), ["odd", "toxic"]) == []


def test_nothing_is_toxic_without_labels(docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.sparkSession.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = toxicity.run_toxicity(docs.sparkSession, str(tmp_path)).collect()
    assert len(rows) == docs.count() and not any(r.is_toxic or r.p_toxic or r.p_junk for r in rows)


def test_language_on_held_out_texts(spark):
    made = {"aa": ["bala", "kuna", "tiru", "mosa"], "bb": ["stref", "grund", "plock", "schen"]}
    rows = [(k, " ".join(RANDOM.choice(made[lang]) for _ in range(12)), lang) for k in range(80) for lang in [("aa", "bb")[k % 2]]]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", "bb")], "doc_id bigint, text string, lang string")
    known = language_id.profiles(table)
    got = language_id.predict_language(known, language_id.learn_prototypes(known.where("doc_id < 40"))).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language_id.predict_language(known, {}).collect()} == {"und"}


def test_word_encoder_equals_the_tokenizer():
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Don't it'S", "a<|endoftext|>b x|>", "ΣΑΣ ÀÉ ﬁ ẞ İi", "x\x1fy a\tb", "12ab, 3.4", "猫が好き。", "  two  ", ""]
    texts += ["".join(RANDOM.choice("aBé1 '.,|<>İ\n猫ß-") for _ in range(40)) for _ in range(300)]
    want = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(pa.array(texts)) == want
