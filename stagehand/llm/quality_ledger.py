"""Quality rules kept as a ledger: every rule is measured once, policies are applied afterwards."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm.tables import WORD, read_corpus

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_bar_words",
)

# Rule k sets bit k.  A rule states what is wrong with a document.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_or_long_words": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "mostly_capitals": "2 * n_upper > n_letters",
    "table_bars": "5 * n_bar_words > n_words",
    "few_letters": "2 * n_letters < word_chars",
}
BITS = {name: 1 << k for k, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A version of what to reject: documents that fail any rule of ``reject``, or ``most`` rules of all."""

    version: str
    reject: tuple[str, ...]
    most: int = len(RULES)

    def rejects(self, failures: Column) -> Column:
        mask = sum(BITS[name] for name in self.reject)
        return (failures.bitwiseAND(mask) != 0) | (F.bit_count(failures) >= self.most)


BASE = Policy("base", ("few_words", "repeated_words"))
CURRENT = Policy("2", tuple(RULES))

_WORDS, _SYMBOLS = re.compile(WORD), re.compile(r"[#*$%&|<>]")


def measure(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one text; a NULL text has no words."""
    text = text or ""
    words = _WORDS.findall(text)
    n = len(words)
    repeated = 0
    if n > 3:
        codes: dict[str, int] = {}
        ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, n)
        pairs = np.unique(ids[:-1] * len(codes) + ids[1:], return_inverse=True)[1]
        _, where, count = np.unique(pairs[:-1] * len(codes) + ids[2:], return_inverse=True, return_counts=True)
        again = np.flatnonzero(count[where] > 1)
        inside = np.zeros(n, bool)
        for k in range(3):
            inside[again + k] = True
        repeated = int(inside.sum())
    lines = [line for line in text.split("\n") if _WORDS.search(line)]
    joined = "".join(words)
    upper = letters = 0
    if joined.isascii():
        codes_ = np.frombuffer(joined.encode(), np.uint8)
        upper = int(((codes_ >= 65) & (codes_ <= 90)).sum())
        letters = upper + int(((codes_ >= 97) & (codes_ <= 122)).sum())
    else:
        letters = sum(map(str.isalpha, joined))
        upper = sum(map(str.isupper, joined))
    return (
        n, len(joined), len(_SYMBOLS.findall(joined)), len(lines) - len(set(lines)), repeated, len(lines), upper, letters, words.count("|"),
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its measurements and ``failures``, the bits of the rules it fails.

    A NULL or empty text has only zeros and fails ``few_words``.  Rows that
    repeat are measured each; columns other than doc_id and text are ignored.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(t) for t in batch.column(1).to_pylist()], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T.copy())], ["doc_id", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES)
    bits = [F.when(F.expr(failed), F.lit(BITS[name])).otherwise(F.lit(0)) for name, failed in RULES.items()]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return docs.select("doc_id", "text").mapInArrow(rows, schema).withColumn("failures", total)


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Adds ``kept``; the ledger isn't measured again for another policy."""
    return ledger.withColumn("kept", ~policy.rejects(F.col("failures")))


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: documents failing it, and those only it rejects.

    Ledger rows are first reduced to one count per distinct set of failures,
    at most 2 to the number of rules, whatever the size of the corpus.
    """
    mask = sum(BITS[name] for name in policy.reject)
    sets = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("failures")).agg(F.count("*").alias("n"))
    table = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(BITS[n]).alias("bit")) for n in policy.reject]))
    return (
        sets.select("*", table.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )


def run_quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = rule_ledger(read_corpus(spark, folder)).withColumn("base_failed", BASE.rejects(F.col("failures")))
    return apply_policy(ledger, CURRENT)
