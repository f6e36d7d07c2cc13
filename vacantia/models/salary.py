"""Estimate an annual salary for every posting to measure the bias caused by missing salaries.

The model is a ridge regression of log salary on hashed title words, category, city and company, so
each feature has a multiplicative effect. Values not seen in training contribute nothing.
"""

from collections.abc import Callable

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.postings import annual_salary, city, company_key
from vacantia.functions.text import distinct_folded_words
from vacantia.functions.times import days_before
from vacantia.models.convergence import (
    fit_to_convergence,
    get_iterations,
    with_iterations,
)
from vacantia.operators import quantiles
from vacantia.operators.skew import lookup_join
from vacantia.operators.staging import dedupe_postings
from vacantia.scratch import checkpoint

HOLD_OUT_DAYS = 30
FEATURE_BUCKETS = 2**16

# L2 regularisation strength: each weight shrinks as if this many postings had shown no effect.
PRIOR_POSTINGS = 2.0


def salary_estimates(
    postings: DataFrame, hold_out_days: int = HOLD_OUT_DAYS
) -> DataFrame:
    """Return one row per id with its stated ``annual_salary`` and an ``estimated_salary``.

    Postings first seen in the last ``hold_out_days`` are ``held_out`` from training to simulate
    future postings. Estimates are null only if there are no salaries to train on.
    """
    cutoff = days_before(postings.agg(F.max("extracted_at")).scalar(), hold_out_days)
    provenance_cols = ["id", "extracted_at", "search_category", "source_page"]
    deduplicated = dedupe_postings(
        postings.select(
            *provenance_cols, "salary_min", "title", "company", "location_name"
        )
    )
    attributes = {
        "category": F.col("search_category"),
        "city": F.lower(city()),
        "company": company_key(),
    }
    attribute_tokens = [
        F.concat_ws("=", F.lit(f"#{name}"), value) for name, value in attributes.items()
    ]
    examples = checkpoint(
        deduplicated.select(
            "id",
            "search_category",
            annual_salary().alias("annual_salary"),
            (F.col("extracted_at") > cutoff).alias("held_out"),
            F.concat(distinct_folded_words("title"), F.array(*attribute_tokens)).alias(
                "tokens"
            ),
        )
    )
    predict = _fit(examples.filter(F.isnotnull("annual_salary") & ~F.col("held_out")))
    return predict(examples).select(
        *examples.drop("tokens").columns, "estimated_salary"
    )


def estimate_quality(estimates: DataFrame) -> DataFrame:
    """Compute the held-out mean absolute error of the model and of a category-median baseline.

    Medians are computed on the training rows. Categories with none fall back to the overall median.
    """
    salary = F.col("annual_salary")
    labelled = estimates.filter(salary.isNotNull())
    training = labelled.filter(~F.col("held_out"))
    category_medians, overall_median = (
        quantiles.compute_distribution(training, keys, salary).summarise(
            median=quantiles.quantile(0.5)
        )
        for keys in (["search_category"], [])
    )
    baseline = F.coalesce("median", overall_median.scalar())
    held_out = labelled.filter("held_out")
    errors = (
        lookup_join(
            held_out, category_medians, ["search_category"], held_out.count(), "left"
        )
        .select(F.abs(F.col("estimated_salary") - salary), F.abs(baseline - salary))
        .toDF("model", "baseline")
    )
    return errors.agg(
        F.count("*").alias("held_out_salaries"),
        F.avg("model").alias("model_error"),
        F.avg("baseline").alias("category_median_error"),
        get_iterations(estimates, "estimated_salary").alias("iterations"),
    )


def missing_salary_bias(estimates: DataFrame) -> DataFrame:
    """Compare each category's mean stated salary with its mean after imputing missing salaries."""
    stated = F.col("annual_salary")
    estimated = F.col("estimated_salary")
    means = estimates.groupBy("search_category").agg(
        F.count("*").alias("postings"),
        F.count(stated).alias("with_annual_salary"),
        F.avg(stated).alias("mean_stated"),
        F.avg(F.when(stated.isNull(), estimated)).alias("mean_estimated_for_rest"),
        F.avg(F.coalesce(stated, estimated)).alias("mean_completed"),
    )
    return means.withColumn("bias", F.col("mean_stated") - F.col("mean_completed"))


def _fit(training: DataFrame) -> Callable[[DataFrame], DataFrame]:
    salary = F.col("annual_salary")
    num_rows, min_salary, max_salary = training.agg(
        F.count("*"), F.min(salary), F.max(salary)
    ).first()
    if min_salary == max_salary:
        return lambda df: df.withColumn(
            "estimated_salary", F.lit(min_salary).cast("double")
        )

    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=FEATURE_BUCKETS
    )
    model, iterations = fit_to_convergence(
        LinearRegression(
            regParam=PRIOR_POSTINGS / num_rows, standardization=False, solver="l-bfgs"
        ),
        hashing_tf.transform(training).withColumn("label", F.log(salary)),
        num_rows,
    )

    def predict(df: DataFrame) -> DataFrame:
        # Clip to the training range, or a very long title could scale the estimate without bound.
        clipped = F.greatest(
            F.lit(min_salary), F.least(F.lit(max_salary), F.exp("prediction"))
        )
        predictions = model.transform(hashing_tf.transform(df))
        estimates = predictions.withColumn("estimated_salary", clipped)
        return with_iterations(estimates, "estimated_salary", iterations)

    return predict
