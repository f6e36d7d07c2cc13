"""Pipeline that converts raw documents into training-ready token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last return the document columns. Every stage
processes texts without truncation, preserves extra columns, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm import bpe, decontamination, language, near_duplicates, pii
from vacantia.llm.tables import read_benchmark, read_documents
from vacantia.scratch import new_work_dir


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or with no language that clearly covers half of the text.

    The model is trained on rows with a ``lang`` label; if there are none, any text containing a
    letter is kept. Null and empty texts are dropped, and duplicate rows get the same result.
    """
    return language.filter_identified(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Null and empty texts count as duplicates of each other. Among rows sharing an id, only the one
    whose text sorts first can be kept. Rows with a null id are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that are mostly contaminated.

    A document that is exactly half contaminated is cleaned and kept. Null and empty texts are
    unchanged, and duplicate rows get the same result.
    """
    return _recompute_n_chars(
        decontamination.decontaminate(docs, read_benchmark(spark, sf_dir))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII by replacing addresses, numbers, names and secrets with placeholder tags.

    No rows are dropped. Null and empty texts are unchanged, and each row is redacted independently,
    even if its id is null or duplicated.
    """
    return _recompute_n_chars(pii.redact(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, failing the job if the ids do not decode to the text.

    No rows are dropped, and null or empty texts produce no tokens. Existing columns with these two
    names are overwritten, and any ``decoded`` column is dropped.
    """
    round_trip_df = bpe.round_trip(docs, bpe.read_ranks(bpe.DEFAULT_VOCABULARY))
    error_message = F.format_string(
        "The ids of document %s do not decode to its text.", "doc_id"
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    validated_ids = F.when(is_lossless, F.col("token_ids")).otherwise(
        F.raise_error(error_message)
    )
    token_columns = {
        "token_ids": validated_ids,
        "n_tokens": F.size("token_ids").cast("long"),
    }
    return round_trip_df.withColumns(token_columns).drop("decoded")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("pii", mask_personal_data),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    docs = read_documents(spark, sf_dir)
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
