"""Find credentials in texts and tell real ones from look-alikes.

Any long word with a digit may be a secret, and so may any word that is assigned
to a name such as "password". A random forest, trained from
findings that people or rules have labelled, removes false positives by how
the candidate is built and where it stands. All work is in DataFrame
expressions and Spark's own forest; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightstats.llm.stored import stored

#: Words that often stand before a credential, and path parts of texts that show invented ones.
SECRET_WORDS = r"(?i)secret|token|passw|passphrase|pwd|key|auth|credential|bearer"
#: A word that assigns a value to such a name, and the end of what stands before a value on its own.
ASSIGNING = rf"(?:{SECRET_WORDS})[^=:]*[=:]+[^=:]"
ASSIGNED_TO = rf"(?:{SECRET_WORDS})[^\s=:]*\s?[=:]+>?$|[=:]\s?(?i:bearer)$"
EXAMPLE_PATHS = r"(?i)test|example|sample|fixture|mock|doc"
FEATURES = [
    "length", "transitions", "distinct_share", "digit_share", "upper_share", "symbol_share",
    "dictionary_share", "path_of_examples", "path_bucket", "secret_word_near", "assigned", "before_bucket", "after_bucket",
]


def frequent_words(docs: DataFrame, text: str = "text", most_words: int = 5000) -> list[str]:
    """The corpus's most frequent words of three letters or more, at most ``most_words``; every text counts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"\b[a-z]{3,}\b"), F.lit(0))).alias("word"))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most_words).collect()]


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source", least_length: int = 12) -> DataFrame:
    """Every word of ``least_length`` characters or more that has a digit, and every word assigned to a secret's name.

    Returns the key, ``path``, ``at`` (the word's number in the text, from 0),
    ``candidate`` without quotes and punctuation around it, and the words
    ``before`` (two) and ``after``. NULL texts have none.
    """
    words = F.split(F.col(text), r"[\x20\x09-\x0D]+")
    # Every word beside its neighbours, from copies of the array moved by a place: one pass, however long the text.
    gap = F.lit(None).cast("string")
    beside = F.arrays_zip(
        F.sequence(F.lit(0), F.size(words) - 1).alias("at"), words.alias("word"), F.concat(F.array(gap), words).alias("one_before"),
        F.concat(F.array(gap, gap), words).alias("two_before"), F.slice(words, F.lit(2), F.size(words)).alias("after"),
    )
    before = lambda w: F.concat_ws(" ", w["two_before"], w["one_before"])
    long = lambda w: (F.length(w["word"]) >= least_length) & w["word"].rlike("[0-9]")
    assigned = lambda w: (w["word"] != "") & (w["word"].rlike(ASSIGNING) | before(w).rlike(ASSIGNED_TO))
    found = F.filter(beside, lambda w: w["at"].isNotNull() & (long(w) | assigned(w)))
    rows = docs.select(F.col(key).alias(key), F.col(path).cast("string").alias("path"), F.explode(found).alias("_found"))
    word, field = F.col("_found.word"), F.col("_found")
    bare = F.regexp_replace(word, r"^[^A-Za-z0-9]+|[^A-Za-z0-9=]+$", "")
    return rows.select(
        key, "path", "_found.at", F.when(bare == "", word).otherwise(bare).alias("candidate"),
        before(field).alias("before"), F.coalesce("_found.after", F.lit("")).alias("after"),
    )


def _share(candidate: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(candidate, f"[^{characters}]", "")) / F.greatest(F.length(candidate), F.lit(1))


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Adds the forest's inputs to candidates.

    Transitions count changes between lower case, upper case, digits and the
    rest; ``dictionary_share`` is the part of the candidate that frequent words
    make up.
    """
    word, before, path = F.col("candidate"), F.col("before"), F.coalesce("path", F.lit(""))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(word, "[0-9]+", "\u0001"), "[a-z]+", "a"), "[A-Z]+", "A"), "[^aA\u0001]+", "-")
    known = F.filter(F.regexp_extract_all(F.lower(word), F.lit("[a-z]{3,}"), F.lit(0)), lambda w: F.array_contains(F.array(*map(F.lit, dictionary or [""])), w))
    covered = F.aggregate(known, F.lit(0), lambda n, w: n + F.length(w))
    bucket = lambda c: F.pmod(F.xxhash64(F.lower(c)), F.lit(32)).cast("double")
    values = {
        "length": F.length(word), "transitions": F.length(kinds) - 1,
        "distinct_share": F.size(F.array_distinct(F.split(word, ""))) / F.greatest(F.length(word), F.lit(1)),
        "digit_share": _share(word, "0-9"), "upper_share": _share(word, "A-Z"), "symbol_share": 1 - _share(word, "A-Za-z0-9"),
        "dictionary_share": covered / F.greatest(F.length(word), F.lit(1)),
        "path_of_examples": path.rlike(EXAMPLE_PATHS).cast("int"), "path_bucket": bucket(path),
        "secret_word_near": (before.rlike(SECRET_WORDS) | word.rlike(SECRET_WORDS)).cast("int"),
        "assigned": (before.rlike("[=:]$") | word.rlike("^[A-Za-z_]+[=:]")).cast("int"),
        "before_bucket": bucket(before), "after_bucket": bucket(F.col("after")),
    }
    return found.select("*", *(value.cast("double").alias(name) for name, value in values.items()))


def fit_forest(labelled: DataFrame, most_findings: int = 20_000, trees: int = 20, depth: int = 6) -> PipelineModel | None:
    """A forest from findings with features and a boolean ``is_secret``; at most ``most_findings`` of them, by hash.

    Without findings there is no forest.
    """
    sample = labelled.select(*FEATURES, F.col("is_secret").cast("double").alias("label"), F.xxhash64("candidate", "before").alias("_draw"))
    sample = stored(sample.orderBy("_draw").limit(most_findings), "labelled-findings")
    if sample.isEmpty():
        return None
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featuresCol="features", labelCol="label")
    return PipelineModel([assemble, forest.fit(assemble.transform(sample))])


def judged(found: DataFrame, forest: PipelineModel | None, least_score: float = 0.5) -> DataFrame:
    """Adds ``score`` (the forest's probability of a real secret) and ``is_secret``.

    All candidates score 0 without a forest, or with one that was shown no secrets.
    """
    if forest is None:
        scored = found.withColumn("score", F.lit(0.0))
    else:
        scored = forest.transform(found).withColumn("score", F.coalesce(F.get(vector_to_array(F.col("probability")), F.lit(1)), F.lit(0.0)))
    return scored.withColumn("is_secret", F.col("score") >= least_score).drop("features", "rawPrediction", "probability", "prediction", *FEATURES)


def find_secrets(docs: DataFrame, label: Callable[[DataFrame], DataFrame], key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Every candidate of every document with the verdict of a forest trained on some of them.

    ``label`` takes the candidates and returns those that are reviewed, with a
    boolean ``is_secret``. Candidates are written to the session's shared folder
    once, for training and scoring.
    """
    found = stored(with_features(candidates(docs, key, text, path), frequent_words(docs, text)), "secret-candidates")
    return judged(found, fit_forest(label(found)))
