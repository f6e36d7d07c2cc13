"""Plans that ingest API responses into the raw table: land, archive, audit and flatten."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.jobs import landing
from vacantia.operators import extraction
from vacantia.plans import sql
from vacantia.schema import POSTING_COLUMNS, POSTING_FIELDS
from vacantia.scratch import unique_name, new_work_dir
from vacantia.sources import archive, pages, raw_table
from vacantia.sources.datasets import read_page_responses, read_postings, read_raw_pages


def land_extraction_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted API responses as page files and list the files written."""
    work_dir = new_work_dir(spark, "extraction")
    responses = read_page_responses(spark, data_dir)
    return landing.land_extraction_runs(
        responses, f"{work_dir}/landing", f"{work_dir}/report"
    )


LAND_EXTRACTION_RUNS_SQL = f"""
WITH good AS (
  SELECT *, CAST(json_array_length(doc, '$.results') AS BIGINT) AS results_saved,
         json_type(doc, '$.count') IN {sql.JSON_NUMBER_TYPES}
           AND page_number * 50 >= TRY_CAST(doc ->> '$.count' AS DOUBLE) AS is_last
  FROM (SELECT DISTINCT *, {sql.JSON_OBJECT} AS doc FROM page_responses)
  WHERE category IN {sql.SCOPE_CATEGORIES_SQL} AND page_number BETWEEN 1 AND 5 AND status_code = 200
    AND results_saved > 0
)
SELECT printf('board_%s_p%d_%s.json', category, page_number,
              strftime(make_timestamp(epoch_us(run_at)), '%Y%m%d_%H%M%S')) AS file_path,
       run_at, category, page_number, results_saved, sha256(payload) AS payload_sha256
FROM good AS page
WHERE page_number - 1 = (
  SELECT count(*) FROM good
  WHERE run_at = page.run_at AND category = page.category AND page_number < page.page_number
    AND is_last IS NOT TRUE)"""


def archive_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all page files and return the size and checksum of each stored payload."""
    path = new_work_dir(spark, "archive")
    archive.archive_raw_pages(
        pages.filter_page_files(read_raw_pages(spark, data_dir)), path
    )
    return archive.archive_inventory(archive.read_archive(spark, path))


ARCHIVE_RAW_PAGES_SQL = f"""{sql.WITH_PAGE_FILES}
SELECT extracted_at, search_category, page_number, strlen(payload) AS payload_bytes,
       sha256(payload) AS payload_sha256
FROM page_files JOIN raw_pages USING (file_path)"""


def file_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run, category and page of each landed file, or nulls for non-page files."""
    files = read_raw_pages(spark, data_dir)
    return pages.with_file_provenance(files).select("file_path", *pages.PAGE_KEY)


FILE_PROVENANCE_SQL = f"""{sql.WITH_PAGE_FILES}
SELECT file_path, extracted_at, search_category, page_number
FROM raw_pages LEFT JOIN page_files USING (file_path)"""


def pagination_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why pagination stopped for each run and category."""
    return extraction.pagination_audit(
        pages.filter_page_files(read_raw_pages(spark, data_dir))
    )


PAGINATION_AUDIT_SQL = f"""{sql.WITH_PAGE_FILES}
SELECT extracted_at, search_category, count(*) AS pages_found, max(page_number) AS last_page,
       CAST(coalesce(sum(json_array_length(doc, '$.results')), 0) AS BIGINT) AS results_saved,
       last(CASE WHEN json_type(doc, '$.count') IN ('BIGINT', 'UBIGINT')
                 THEN CAST(doc ->> '$.count' AS BIGINT) END
            ORDER BY page_number) AS total_available,
       CASE WHEN CAST(last_page AS BIGINT) * 50 >= total_available THEN 'exhausted'
            WHEN last_page >= 5 THEN 'capped' ELSE 'incomplete' END AS stop_reason
FROM page_files GROUP BY 1, 2"""


def extraction_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run produced all expected page files and list any missing pages."""
    return extraction.extraction_integrity(
        pages.filter_page_files(read_raw_pages(spark, data_dir))
    )


EXTRACTION_INTEGRITY_SQL = f"""{sql.WITH_PAGE_FILES}, expected AS (
  SELECT *, unnest(range(1, 6)) AS page_number
  FROM (SELECT extracted_at, unnest(list_value{sql.SCOPE_CATEGORIES_SQL}) AS search_category
        FROM (SELECT DISTINCT extracted_at FROM page_files))
)
SELECT extracted_at, search_category, 5 AS expected_pages,
       CAST(count(file_path) AS INT) AS found_pages,
       coalesce(string_agg(page_number, ',' ORDER BY page_number) FILTER (file_path IS NULL), '')
         AS missing_pages,
       found_pages = 5 AS complete
FROM expected LEFT JOIN page_files USING (extracted_at, search_category, page_number)
GROUP BY 1, 2"""


def flatten_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten readable pages to one row per record, leaving the publication time as a string."""
    records = pages.explode_page_records(
        pages.filter_page_files(read_raw_pages(spark, data_dir))
    )
    return pages.flatten_postings(records).select(*POSTING_COLUMNS, "result_pos")


FLATTEN_POSTINGS_SQL = f"""{sql.WITH_RECORDS}
SELECT {", ".join(POSTING_COLUMNS)}, result_pos
FROM (SELECT * REPLACE (created_text AS created) FROM flat)"""


def prepare_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid postings from the landed pages, conformed to the raw table schema."""
    return raw_table.enforce_schema(
        pages.get_valid_postings(pages.validate_files(read_raw_pages(spark, data_dir)))
    )


PREPARE_LOAD_SQL = f"{sql.WITH_RECORDS} SELECT {', '.join(POSTING_COLUMNS)} FROM loaded"


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unexpected files, unreadable pages and invalid records that would fail a strict load."""
    return pages.get_rejects(pages.validate_files(read_raw_pages(spark, data_dir)))


LOAD_REJECTS_SQL = f"""{sql.WITH_RECORDS}
SELECT file_path, result_pos, if(id IS NULL, 'missing_id', 'bad_created') AS reason, id,
       created_text
FROM flat ANTI JOIN loaded USING (file_path, result_pos)
UNION ALL SELECT file_path, -1, 'unreadable', NULL, NULL FROM page_files WHERE doc IS NULL
UNION ALL SELECT file_path, -1, 'stray_file', NULL, NULL
          FROM raw_pages ANTI JOIN page_files USING (file_path) WHERE file_path NOT LIKE '%/%'"""


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings into a raw table with column descriptions and return its data dictionary."""
    table_name = unique_name("postings_raw")
    table = raw_table.create_raw_table(spark, table_name, new_work_dir(spark, "raw"))
    raw_table.load_table(read_postings(spark, data_dir), table)
    return raw_table.build_data_dictionary(spark, table_name)


DATA_DICTIONARY_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{data_type.typeName()}' AS data_type,
       {name == "id"} AS mandatory, $${description}$$ AS description,
       count({name}) AS present_rows, count(*) AS total_rows
FROM postings"""
    for ordinal, (name, data_type, _, description) in enumerate(POSTING_FIELDS, start=1)
)
