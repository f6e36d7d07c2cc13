"""Helpers for keeping intermediate results on shared storage so they survive executor loss."""

import logging
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where the setting is missing, a local session gets a temporary folder. On a cluster that would
    be a different folder on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    is_local = sc.master.partition("[")[0] == "local"
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
            if sc.getCheckpointDir().startswith("file:") and not is_local:
                log.warning(
                    "%s is a local path, so every machine must mount it.",
                    configured_dir,
                )
    elif current_dir is None:
        if not is_local:
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vacantia-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a unique name that is valid for a table or directory."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for a job with no explicit output path."""
    return f"{get_shared_dir(spark)}/{unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return the result with its row count."""
    checkpointed_df = checkpoint(df)
    return checkpointed_df, checkpointed_df.count()
