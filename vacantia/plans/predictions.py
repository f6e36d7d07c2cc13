"""Model predictions for postings: salary imputation, intermediary detection and title roles."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.jobs.predictions import (
    publish_intermediary_scores,
    publish_salary_estimates,
    publish_title_roles,
)
from vacantia.models import intermediaries, salary
from vacantia.scratch import new_work_dir
from vacantia.sources.datasets import (
    read_company_labels,
    read_postings,
    read_title_labels,
)


def salary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an annual salary estimate for each posting, with the model's holdout error."""
    return publish_salary_estimates(
        read_postings(spark, data_dir), new_work_dir(spark, "salaries")
    )


def missing_salary_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much missing salaries bias the mean reported salary in each category."""
    return salary.missing_salary_bias(
        salary.salary_estimates(read_postings(spark, data_dir))
    )


def intermediary_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each company's probability of being an agency or aggregator, with model accuracy."""
    postings = read_postings(spark, data_dir)
    labels = read_company_labels(spark, data_dir)
    return publish_intermediary_scores(
        postings, labels, new_work_dir(spark, "intermediaries")
    )


def employer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 employers, excluding known and predicted intermediaries."""
    postings = read_postings(spark, data_dir)
    labels = read_company_labels(spark, data_dir)
    return intermediaries.employer_ranking(
        intermediaries.intermediary_classifier(postings, labels)
    )


def learned_title_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's role from manual labels and publish the results with model accuracy."""
    postings = read_postings(spark, data_dir)
    labels = read_title_labels(spark, data_dir)
    return publish_title_roles(postings, labels, new_work_dir(spark, "title_roles"))
