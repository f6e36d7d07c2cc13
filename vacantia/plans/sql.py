"""Helpers for building the DuckDB reference queries that tests compare plan results against."""

SCOPE_CATEGORIES_SQL = "('it-jobs', 'hr-jobs', 'legal-jobs', 'consultancy-jobs')"
JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

IS_TEST_RECORD = (
    "(regexp_matches(lower(title), 'contract dummy job|job for testing') IS TRUE)"
)
PAGE_NUMBER = "CAST(source_page[2:] AS BIGINT)"
ANNUAL_SALARY_FILTER = "FILTER (salary_min >= 17094)"


def trim_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


COMPANY_KEY = trim_whitespace("lower(company)")
CITY = trim_whitespace("string_split(location_name, ',')[1]")


def count_if(condition: str) -> str:
    """Return SQL that counts rows matching a condition, giving 0 if none match."""
    return f"count(*) FILTER ({condition})"


def pct(part: str, total: str) -> str:
    """Return SQL for an unrounded percentage, which is null when ``total`` is 0."""
    return f"100e0 * ({part}) / nullif({total}, 0)"


def pct_half_up(part: str, total: str) -> str:
    """Return SQL for a percentage rounded half up to one decimal, using integer arithmetic."""
    return f"((2000 * ({part}) + ({total})) // nullif(2 * ({total}), 0)) / 10e0"


def pct_half_even(part: str, total: str, decimals: int) -> str:
    """Return SQL for a percentage rounded half to even."""
    return f"round_even(1e{decimals + 2} * ({part}) / nullif({total}, 0), 0) / 1e{decimals}"


def round_half_even(expr: str, decimals: int) -> str:
    """Return SQL that rounds a double half to even, based on its decimal representation."""
    scaled = f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(34, 18)) * {10**decimals}"
    return f"CAST(round_even({scaled}, 0) AS DOUBLE) / 1e{decimals}"


def utc_date_trunc(timestamp: str, unit: str) -> str:
    """Return SQL that truncates a timestamp to the first day of its UTC week, month or quarter."""
    return f"CAST(date_trunc('{unit}', make_timestamp(epoch_us({timestamp}))) AS DATE)"


def older_than(days: int, as_of: str) -> str:
    """Return a predicate for postings created over ``days`` * 24 hours before ``as_of``."""
    return f"epoch_us({as_of}) - epoch_us(created) > {days * 86_400_000_000}"


def unpivot(table: str, columns: tuple[str, ...], data_type: str = "DOUBLE") -> str:
    """Return a subquery that unpivots ``columns`` into ``column_name, v`` rows."""
    selects = (
        f"SELECT '{name}' AS column_name, CAST({name} AS {data_type}) AS v FROM {table}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def json_string(expr: str, path: str) -> str:
    """Return SQL that extracts the JSON value at ``path`` if it is a string, otherwise null."""
    return f"CASE WHEN json_type({expr}, '{path}') = 'VARCHAR' THEN {expr} ->> '{path}' END"


def _text_field(path: str) -> str:
    allowed_types = "('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')"
    return f"CASE WHEN json_type(rec, '$.{path}') IN {allowed_types} THEN rec ->> '$.{path}' END"


def _number_field(path: str) -> str:
    number = f"CAST(rec ->> '$.{path}' AS DOUBLE)"
    return (
        f"CASE WHEN json_type(rec, '$.{path}') IN {JSON_NUMBER_TYPES} THEN {number} END"
    )


JSON_OBJECT = """
CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END"""

# Defines the page_files CTE: one row per page file, with a null doc for malformed payloads.
WITH_PAGE_FILES = rf"""
WITH named_files AS (
  SELECT *, regexp_extract(file_path,
    '^board_([a-z0-9-]+)_p([1-9]\d{{0,8}})_(\d{{8}}_\d{{6}})\.json$',
    ['category', 'page', 'stamp']) AS part
  FROM raw_pages
), page_files AS (
  SELECT file_path, part.category AS search_category, TRY_CAST(part.page AS INT) AS page_number,
         try_strptime(part.stamp, '%Y%m%d_%H%M%S') AS extracted_at, {JSON_OBJECT} AS doc
  FROM named_files WHERE extracted_at IS NOT NULL
)"""

# Adds the CTEs records (raw JSON as rec), flat (extracted fields) and loaded (valid records).
WITH_RECORDS = rf"""{WITH_PAGE_FILES}, records AS (
  SELECT * EXCLUDE (doc, results), unnest(results) AS rec,
         CAST(generate_subscripts(results, 1) - 1 AS INT) AS result_pos
  FROM (SELECT *, json_extract(doc, '$.results[*]') AS results FROM page_files)
), flat AS (
  SELECT {_text_field("id")} AS id,
         {_text_field("title")} AS title,
         {_text_field("description")} AS description,
         {_text_field("company.display_name")} AS company,
         {_text_field("redirect_url")} AS redirect_url,
         search_category,
         {_text_field("category.tag")} AS category_tag,
         {_text_field("category.label")} AS category_label,
         {_text_field("location.display_name")} AS location_name,
         {_number_field("latitude")} AS latitude,
         {_number_field("longitude")} AS longitude,
         {_number_field("salary_min")} AS salary_min,
         {_number_field("salary_max")} AS salary_max,
         {_text_field("salary_is_predicted")} AS salary_is_predicted,
         {_text_field("contract_type")} AS contract_type,
         {_text_field("contract_time")} AS contract_time,
         {_text_field("created")} AS created_text,
         CASE WHEN regexp_full_match(created_text, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
              THEN try_strptime(created_text, '%Y-%m-%dT%H:%M:%SZ') END AS created,
         'p' || page_number AS source_page,
         extracted_at, page_number, file_path, result_pos, rec
  FROM records
), loaded AS (
  SELECT * FROM flat WHERE id IS NOT NULL AND (created_text IS NULL OR created IS NOT NULL)
)"""

# The ten control totals, for any table with the raw table's schema.
CONTROL_TOTALS = """
count(*) AS total_rows, count(DISTINCT id) AS distinct_ids, count(salary_min) AS with_salary,
count(*) - count(company) AS without_company, count(latitude) AS with_coordinates,
count(contract_type) AS with_contract_type, count(contract_time) AS with_contract_time,
min(created) AS earliest_posting, max(created) AS latest_posting,
min(extracted_at) AS extraction_run"""
