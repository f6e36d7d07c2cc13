"""Queries that run each corpus operator on a full table in a data directory, with default settings.

The results are compact audit tables that summarize long outputs as counts and digests. Where a
result, or its model-independent part, can be expressed in SQL, a constant next to the query holds
the DuckDB reference implementation, and the tests compare the two.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    main_text,
    near_duplicates,
    pii,
    pseudo_likelihood,
    quality,
    warc,
)
from vacantia.llm.tables import read_benchmark, read_documents, read_pages
from vacantia.scratch import new_work_dir

_WORDS_SQL = rf"""regexp_extract_all(
  translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
  '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs_df = read_documents(spark, data_dir)
    return pseudo_likelihood.score(docs_df, pseudo_likelihood.train(docs_df))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs_df = read_documents(spark, data_dir)
    ranks = bpe.read_ranks(bpe.DEFAULT_VOCABULARY)
    return bpe.round_trip(docs_df.select("doc_id", "text"), ranks, packed=True).select(
        "doc_id",
        (F.length("token_ids") / bpe.PACKED_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        _sha256("token_ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest ID in its cluster of exact and near duplicates."""
    return near_duplicates.near_duplicate_classes(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result for its language and source."""
    return quality.evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


QUALITY_MEASURES_SQL = r"""
WITH split AS (
  SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^ \t-\r]+') AS words,
         [own FOR own IN string_split(body, chr(10)) IF regexp_matches(own, '[^ \t-\r]')] AS lines
  FROM documents
), repeated AS (
  SELECT doc_id, i
  FROM (SELECT doc_id, unnest([{'i': i, 'run': words[i:i + 2]} FOR i IN range(1, len(words) - 1)],
                              max_depth := 2) FROM split)
  QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
  SELECT doc_id, count(DISTINCT place) AS n
  FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS place FROM repeated) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read each record back via the capture index."""
    pages_df = read_pages(spark, data_dir)
    archive_dir = new_work_dir(spark, "archive")
    warc.write_archive(pages_df, archive_dir)
    return warc.read_captures(
        warc.find_captures(pages_df, archive_dir), archive_dir
    ).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        _sha256("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVE_ROUND_TRIP_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(payload_bytes >= 100 AND page_id > original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload,
             min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original FROM pages)"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    texts_df = main_text.extract_main_text(read_pages(spark, data_dir))
    return texts_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_shared_lines",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs_df = read_documents(spark, data_dir)
    benchmark_df = read_benchmark(spark, data_dir)
    return decontamination.find_overlaps(
        docs_df.select("doc_id", "text"), benchmark_df
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents), windows AS (
  SELECT item_id, size, unnest([array_to_string(words[i:i + size - 1], ' ')
                                FOR i IN range(1, len(words) - size + 2)]) AS run
  FROM (SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS_SQL} AS words,
               least(len(words), 10) AS size FROM benchmark)
  WHERE size > 0
), runs AS (
  SELECT doc_id, unnest([{{'i': i, 'run': array_to_string(words[i:i + size - 1], ' ')}}
                         FOR i IN range(1, len(words) - size + 2)], max_depth := 2)
  FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)
), hits AS (
  SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id)) AS items
  FROM (SELECT doc_id, item_id, unnest(range(i, i + size)) AS place
        FROM runs JOIN windows USING (run))
  GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs_df = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return language.identify(docs_df, language.train(docs_df.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.array_join(F.col("languages")["lang"], ",").alias("languages"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end`` and count validated spans by type."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("pii_spans", lambda span: span["is_base"])
    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        _sha256(format_spans(base_spans)).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned or quoted in each document."""
    licenses_df = licenses.scan_licenses(read_documents(spark, data_dir))
    return licenses_df.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


LICENSE_PHRASES_SQL = f"""
SELECT doc_id, len(words) AS n_words, len(places) AS n_base,
       places[1].start AS first_word, places[-1].start AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([p.label FOR p IN places])), ','), '')
         AS base_labels
FROM (
  SELECT *, [p FOR p IN [{{'start': i - 1, 'label': CASE
      WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
      WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
      WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END}}
    FOR i IN range(1, len(words))] IF p.label IS NOT NULL] AS places
  FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
)"""


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
