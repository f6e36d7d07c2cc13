"""Classify job titles into standard roles using editor labels.

The lexicon in ``operators.titles`` only matches a title's literal wording. Editor labels also cover
typos and synonyms, such as "people manager" for HR manager. A naive Bayes model learns these from
the lexicon role, the title's words and character n-grams of its leading words. It trains in one
aggregation, and its size depends only on the number of roles and hash buckets.
"""

from collections.abc import Callable

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.operators.titles import clean_title, with_roles
from vacantia.scratch import checkpoint

FEATURE_BUCKETS = 2**14
MAX_ROLES = 500
# One in this many distinct titles is held out from training to measure accuracy.
HOLD_OUT_ONE_IN = 5

# Titles start with the job. The sector and location that follow may suggest unrelated roles.
_LEADING_WORDS = 3
_CHAR_NGRAM_SIZE = 4
_LEXICON_WEIGHT = 8
_SMOOTHING = 0.05
_ACCURACY_COLUMNS = {"lexicon_accuracy": "role", "model_accuracy": "learned_role"}


def is_held_out() -> Column:
    """Return whether a title is held out. Case and accent variants fall in the same split."""
    return F.pmod(F.xxhash64(clean_title("title")), F.lit(HOLD_OUT_ONE_IN)) == 0


def fit_roles(labels: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Train on ``title, role`` rows and return a transform that adds ``learned_role``.

    The transform expects the output of ``with_roles``. The learned role is null if the title has
    no words or there are no training labels.
    """
    training = labels.filter(F.isnotnull("role") & ~is_held_out())
    labelled_titles = training.select("title", F.col("role").alias("verdict"))
    examples = checkpoint(_with_features(with_roles(labelled_titles)))
    roles = sorted(
        row.verdict for row in examples.select("verdict").distinct().take(MAX_ROLES + 1)
    )
    if len(roles) > MAX_ROLES:
        raise ValueError(f"The labels name more than {MAX_ROLES} roles.")
    if not roles:
        return lambda titles: titles.withColumn(
            "learned_role", F.lit(None).cast("string")
        )

    label = F.array_position(F.lit(roles), F.col("verdict")) - 1
    model = NaiveBayes(smoothing=_SMOOTHING).fit(examples.withColumn("label", label))
    role = F.when(
        F.col("clean_title") != "", F.lit(roles)[F.col("prediction").cast("int")]
    )
    return lambda titles: model.transform(_with_features(titles)).select(
        *titles.columns, role.alias("learned_role")
    )


def role_accuracy(
    labels: DataFrame, predict: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute lexicon and model accuracy against the editor labels on held-out titles."""
    held_out = labels.filter(F.isnotnull("role") & is_held_out())
    predictions = predict(
        with_roles(held_out.select("title", F.col("role").alias("verdict")))
    )
    return predictions.agg(
        F.count("*").alias("held_out_titles"),
        *(
            F.avg(F.col(column).eqNullSafe(F.col("verdict")).cast("int")).alias(name)
            for name, column in _ACCURACY_COLUMNS.items()
        ),
    )


def _with_features(titles: DataFrame) -> DataFrame:
    text = F.coalesce("clean_title", F.lit(""))
    leading_words = F.format_string(
        " %s ", F.substring_index(text, " ", _LEADING_WORDS)
    )
    tokens = F.concat(
        F.array_repeat(F.concat(F.lit("#"), "role"), _LEXICON_WEIGHT),
        F.array_distinct(F.split(text, " ")),
        F.regexp_extract_all(leading_words, F.lit(f"(?=(.{{{_CHAR_NGRAM_SIZE}}}))")),
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=FEATURE_BUCKETS
    )
    return hashing_tf.transform(titles.withColumn("tokens", tokens))
