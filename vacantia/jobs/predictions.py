"""Jobs that train a model and publish its predictions and holdout evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from vacantia.jobs.publishing import publish
from vacantia.models.intermediaries import classifier_quality, intermediary_classifier
from vacantia.models.roles import fit_roles, role_accuracy
from vacantia.models.salary import estimate_quality, salary_estimates
from vacantia.operators.titles import title_normalisation

log = logging.getLogger(__name__)


def publish_salary_estimates(postings: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return ``salary_estimates``. Write error metrics to ``estimate_quality``."""
    estimates_df = publish(salary_estimates(postings), output_dir, "salary_estimates")
    metrics_df = publish(estimate_quality(estimates_df), output_dir, "estimate_quality")
    log.info("Salary estimates: %s", metrics_df.first().asDict())
    return estimates_df


def publish_intermediary_scores(
    postings: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Publish and return ``intermediary_scores``. Write accuracy to ``classifier_quality``."""
    scores_df = publish(
        intermediary_classifier(postings, labels), output_dir, "intermediary_scores"
    )
    metrics_df = publish(
        classifier_quality(scores_df), output_dir, "classifier_quality"
    )
    log.info("Intermediary scores: %s", metrics_df.first().asDict())
    return scores_df


def publish_title_roles(
    postings: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Publish and return ``title_roles``. Write holdout accuracy to ``role_accuracy``."""
    predict = fit_roles(labels)
    metrics_df = publish(role_accuracy(labels, predict), output_dir, "role_accuracy")
    log.info("Title roles: %s", metrics_df.first().asDict())
    return publish(predict(title_normalisation(postings)), output_dir, "title_roles")
