"""Classify companies as intermediaries (agencies, aggregators) or direct employers.

The model is trained on the companies an editor has labelled. Features are a company's frequent
words (those in its name and those that recur in its ads) and its behaviour: posting volume and the
number of categories and cities it advertises in.

Companies are assigned to folds by a hash of their key, and each fold is scored by a logistic
regression trained on the other folds, so a company's label never leaks into its own score.
"""

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, Binarizer, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.concurrency import map_concurrently
from vacantia.functions.numbers import rounded_percent
from vacantia.functions.postings import city, company_key
from vacantia.functions.text import extract_letter_tokens
from vacantia.models.convergence import (
    fit_to_convergence,
    get_iterations,
    with_iterations,
)
from vacantia.operators import quantiles
from vacantia.operators.ordering import descending_by
from vacantia.operators.shaping import grand_total
from vacantia.operators.skew import lookup_join, rows_per_task
from vacantia.scratch import checkpoint, new_work_dir

FOLDS = 5

FEATURE_BUCKETS = 2**15

# A word counts as frequent if it appears in more than this fraction of a company's distinct ads.
HABITUAL_SHARE = 0.12

# Each company's ads are salted into groups of about this size, so that the largest agency is spread
# across many tasks. Most companies have a single group.
ADS_PER_BUNDLE = 500

# L2 regularisation strength, expressed as an equivalent number of labelled companies.
PRIOR_COMPANIES = 10.0

# Ignore features expected in fewer than this many labelled companies. Rare words are mostly noise,
# especially when there are few labels.
MIN_EXPECTED_COMPANIES = 0.6

# Each ad gets this many copies of an empty sentinel token. That makes it a company's largest count,
# even if two words collide in a hash bucket, so dividing by it normalises counts to fractions.
_YARDSTICK = 2


def intermediary_classifier(
    postings: DataFrame, labels: DataFrame, num_folds: int = FOLDS
) -> DataFrame:
    """Return every company with its ``editor_label`` and probability of being an intermediary."""
    profiles = checkpoint(
        _company_profiles(postings)
        .join(resolve_editor_labels(labels), "company_key", "left")
        .withColumn("fold", F.pmod(F.xxhash64("company_key"), F.lit(num_folds)))
    )
    companies = _with_features(profiles)
    label = F.col("editor_label").cast("double").alias("label")
    labelled = checkpoint(
        companies.select("fold", "features", label).dropna(subset="label")
    )
    # Safe to collect: one row per fold.
    fold_counts = labelled.groupBy("fold").agg(F.count("*"), F.sum("label")).collect()

    def score_fold(fold: int) -> tuple[DataFrame, int]:
        held_out = companies.filter(F.col("fold") == fold)
        num_examples = sum(
            count for fold_id, count, _ in fold_counts if fold_id != fold
        )
        num_positives = sum(
            count for fold_id, _, count in fold_counts if fold_id != fold
        )
        if num_positives in (0, num_examples):
            return (
                held_out.withColumn(
                    "score", F.lit((num_positives + 1) / (num_examples + 2))
                ),
                0,
            )
        model, iterations = fit_to_convergence(
            LogisticRegression(
                regParam=PRIOR_COMPANIES / num_examples, standardization=False
            ),
            labelled.filter(F.col("fold") != fold),
            num_examples,
        )
        fold_predictions = _without_training_summary(
            model, held_out.sparkSession
        ).transform(held_out)
        return (
            fold_predictions.withColumn("score", vector_to_array("probability")[1]),
            iterations,
        )

    output_cols = ["company_key", "distinct_postings", "editor_label", "score"]
    scored_folds, iterations = zip(
        *map_concurrently(postings.sparkSession, score_fold, range(num_folds))
    )
    scores = reduce(
        DataFrame.union, (fold_df.select(output_cols) for fold_df in scored_folds)
    )
    predictions = scores.withColumn("predicted", F.col("score") >= 0.5)
    return with_iterations(predictions, "score", max(iterations))


def resolve_editor_labels(labels: DataFrame) -> DataFrame:
    """Return one ``editor_label`` per company key, or null if labels are missing or conflict."""
    min_label = F.min("is_intermediary")
    max_label = F.max("is_intermediary")
    return labels.groupBy(company_key().alias("company_key")).agg(
        F.when(min_label == max_label, min_label).alias("editor_label")
    )


def employer_ranking(scores: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` direct employers by posting count. Editor labels override the model."""
    employers = scores.filter(~F.coalesce("editor_label", "predicted"))
    top = employers.orderBy(descending_by("distinct_postings", "company_key")).limit(n)
    total_postings = grand_total(employers, "distinct_postings")
    return top.select(
        "company_key",
        "distinct_postings",
        rounded_percent("distinct_postings", total_postings).alias("pct_of_direct"),
        F.isnotnull("editor_label").alias("confirmed"),
    )


def classifier_quality(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC, precision and recall over the labelled companies."""
    label = F.col("editor_label")
    predicted = F.col("predicted")
    ranked = quantiles.compute_distribution(
        scores.filter(label.isNotNull()),
        [],
        F.col("score"),
        agencies=F.count_if(label),
        flagged=F.count_if(predicted),
        hits=F.count_if(label & predicted),
    )
    # AUC is the normalised Mann-Whitney U statistic, derived from the mean rank of the positives.
    num_positives = quantiles.sum_or_zero("agencies")
    rank = F.col("weight_before") + (F.col("weight") + 1) / 2
    mean_rank = F.try_divide(F.sum(F.col("agencies") * rank), num_positives)
    return ranked.summarise(
        labelled_companies=quantiles.row_count(),
        intermediaries=num_positives,
        roc_auc=F.try_divide(
            mean_rank - (num_positives + 1) / 2, quantiles.row_count() - num_positives
        ),
        precision=F.try_divide(F.sum("hits"), F.sum("flagged")),
        recall=F.try_divide(F.sum("hits"), num_positives),
        iterations=get_iterations(scores, "score"),
    )


def _without_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the Spark session, which cannot always be serialized to executors.
    """
    path = new_work_dir(spark, "intermediary_model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add IDF-weighted features for frequent words and posting behaviour.

    Features that are too rare, or shared by all companies, get zero weight.
    """
    num_companies, num_labelled = profiles.agg(
        F.count("*"), F.count("editor_label")
    ).first()
    if not num_labelled:
        return profiles.withColumnRenamed("counts", "features")
    min_doc_freq = int(MIN_EXPECTED_COMPANIES * num_companies / num_labelled)
    stages = [
        Normalizer(inputCol="counts", outputCol="shares", p=float("inf")),
        Binarizer(
            inputCol="shares", outputCol="habits", threshold=HABITUAL_SHARE / _YARDSTICK
        ),
        VectorAssembler(inputCols=["habits", "behaviour"], outputCol="traits"),
        IDF(inputCol="traits", outputCol="features", minDocFreq=min_doc_freq),
    ]
    return Pipeline(stages=stages).fit(profiles).transform(profiles)


def _behaviour_features() -> Column:
    """Aggregate a company's ads into threshold indicators for posting, category and city counts."""
    count_thresholds = [
        (F.count_distinct("id"), (2, 4, 8, 16, 32, 64)),
        (F.count_distinct("search_category"), (2, 3, 4)),
        (F.count_distinct(city()), (2, 4, 8, 16)),
    ]
    indicators = [
        (count >= t).cast("double")
        for count, thresholds in count_thresholds
        for t in thresholds
    ]
    return array_to_vector(F.array(*indicators))


def _company_profiles(postings: DataFrame) -> DataFrame:
    """Compute each company's posting count, behaviour features and distinct-ad count per word."""
    ads = postings.withColumn("company_key", company_key()).filter(
        F.col("company_key") != ""
    )
    company_stats = checkpoint(
        ads.groupBy("company_key").agg(
            F.count_distinct("id").alias("distinct_postings"),
            F.ceil(F.count("*") / ADS_PER_BUNDLE).alias("bundles"),
            _behaviour_features().alias("behaviour"),
        )
    )
    hot_keys = company_stats.filter(F.col("bundles") > 1).select(
        "company_key", "bundles"
    )
    if hot_keys.count() <= rows_per_task(postings.sparkSession):
        joined = ads.join(F.broadcast(hot_keys), "company_key", "left")
    else:
        joined = lookup_join(ads, hot_keys, ["company_key"], postings.count(), "left")
    salt = F.pmod(F.xxhash64("description"), F.col("bundles")).alias("bundle")
    grouped_texts = joined.groupBy("company_key", salt).agg(
        F.collect_set(F.concat_ws(" ", "company_key", "description")).alias("texts")
    )
    word_counts = checkpoint(_count_words(grouped_texts))
    is_unsalted = F.isnull("bundle")
    unsalted = word_counts.filter(is_unsalted).drop("bundle")
    salted = word_counts.filter(~is_unsalted)
    summed = salted.groupBy("company_key").agg(Summarizer.sum(F.col("counts")))
    return unsalted.union(summed).join(company_stats.drop("bundles"), "company_key")


def _count_words(grouped_texts: DataFrame) -> DataFrame:
    def tokenize(text: Column) -> Column:
        distinct_words = F.array_distinct(extract_letter_tokens(F.lower(text)))
        return F.concat(distinct_words, F.array_repeat(F.lit(""), _YARDSTICK))

    tokenized = grouped_texts.withColumn(
        "words", F.flatten(F.transform("texts", tokenize))
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=FEATURE_BUCKETS
    )
    return hashing_tf.transform(tokenized).drop("texts", "words")
