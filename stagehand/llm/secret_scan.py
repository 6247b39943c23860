"""Secret scanning: wide candidate patterns, and a random forest that removes false positives.

DataFrame functions and Spark's own machine learning do all of the work.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.session import materialise

# A candidate is a run of at least 12 key characters with a digit in it.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{12,}"
AROUND = 40
# Words that credentials are named by, and words that make a value look invented or ordinary.
NAMES = "token|secret|passwd|password|api[_-]?key|credential|private|auth|bearer"
DICTIONARY = "test|example|sample|dummy|fake|user|admin|default|change|your|key|name|file|image|page|data|http|www|com|html|the|and|ing|tion"
TEST_PATHS = "test|example|fixture|mock|sample|docs?/"
FEATURES = (
    "length", "digits", "capitals", "changes", "distinct", "covered", "hex_only", "test_path", "named_before", "named_after", "assigned", "quoted",
)
# Labelled findings that the forest is trained on, at most; drawn by a hash.
MAX_TRAINING = 20_000
SEED = 11


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.char_length(text)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of ``docs(doc_id, path, text)``: doc_id, path, place (from 0), value, before and after.

    ``before`` and ``after`` hold up to 40 characters around it.  Each text is
    read whole and split once at its candidates, so a long one costs no more
    per character than a short one.  NULL and empty texts have none.
    """
    # Values and the stretches between them take turns: between[k], value[k], between[k + 1].
    parts = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id",
        "path",
        F.regexp_extract_all("text", F.lit(f"({CANDIDATE})")).alias("values"),
        F.split("text", CANDIDATE).alias("between"),
    )
    around = F.transform("between", lambda x: F.struct(F.right(x, F.lit(AROUND)).alias("end"), F.left(x, F.lit(AROUND)).alias("start")))
    found = parts.select("doc_id", "path", "values", around.alias("between")).select("*", F.posexplode("values").alias("place", "value"))
    return found.select(
        "doc_id",
        "path",
        "place",
        "value",
        F.get("between", F.col("place"))["end"].alias("before"),
        F.get("between", F.col("place") + 1)["start"].alias("after"),
    )


def describe(findings: DataFrame) -> DataFrame:
    """Adds the forest's inputs to findings."""
    value, near = F.col("value"), F.lower("before")
    low = F.lower(value)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    made = {
        "length": F.char_length(value),
        "digits": _share(value, "[0-9]"),
        "capitals": _share(value, "[A-Z]"),
        "changes": (F.char_length(kinds) - 1) / F.char_length(value),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.char_length(value),
        "covered": 1 - F.char_length(F.regexp_replace(low, DICTIONARY, "")) / F.char_length(value),
        "hex_only": low.rlike("^[0-9a-f]+$"),
        "test_path": F.lower(F.coalesce("path", F.lit(""))).rlike(TEST_PATHS),
        "named_before": near.rlike(NAMES),
        "named_after": F.lower("after").rlike(NAMES),
        "assigned": near.rlike(r"[=:]\s*[\"']?$"),
        "quoted": near.rlike("[\"']$"),
    }
    return findings.withColumns({name: made[name].cast("double") for name in FEATURES})


def train_forest(labelled: DataFrame, max_training: int = MAX_TRAINING) -> PipelineModel | float:
    """Fits the forest on findings with a column ``is_secret`` (0 or 1).

    Of more than ``max_training`` findings, those with the smallest hashes are
    used.  They are written out first, since fitting reads them many times.  If
    all have the same label there is nothing to learn, and that label is
    returned; without any findings it is 1, so that all candidates are reviewed.
    """
    drawn = labelled.dropna(subset=["is_secret"]).orderBy(F.xxhash64("doc_id", "place", "value")).limit(max_training)
    rows = materialise(describe(drawn).withColumn("label", F.col("is_secret").cast("double")), "labelled-findings")
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return 1.0 if low is None else low
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=SEED, featuresCol="inputs")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="inputs"), forest]).fit(rows)


def scan_secrets(docs: DataFrame, forest: PipelineModel | float) -> DataFrame:
    """Every candidate with the probability that it is a secret, and the verdict.

    Columns: doc_id, place, value, probability, is_secret.  False positives stay
    in the result with is_secret false, so nothing is lost for review.
    """
    if isinstance(forest, float):
        scored, p = find_candidates(docs), F.lit(forest)
    else:
        scored = forest.transform(describe(find_candidates(docs)))
        p = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select("doc_id", "place", "value", p.alias("probability"), (p >= 0.5).alias("is_secret"))
