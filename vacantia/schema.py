"""Explicit schemas. Schema inference is never used, so all-null columns keep their types."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
INSTANT = TimestampType()


class PostingField(NamedTuple):
    """A raw table column. Columns without a JSON path are derived from the page file name."""

    name: str
    data_type: DataType
    json_path: str | None
    description: str


POSTING_FIELDS = (
    PostingField(
        "id", TEXT, "id", "The provider's identifier, as text. Recurs across pages."
    ),
    PostingField(
        "title", TEXT, "title", "Job title as advertised; includes test records."
    ),
    PostingField(
        "description", TEXT, "description", "Text of the ad, mostly cut short."
    ),
    PostingField(
        "company", TEXT, "company.display_name", "Advertiser as typed, or an agency."
    ),
    PostingField(
        "redirect_url", TEXT, "redirect_url", "Link to the ad, for manual checks."
    ),
    PostingField("search_category", TEXT, None, "Category that the run asked for."),
    PostingField(
        "category_tag", TEXT, "category.tag", "Category that the provider assigned."
    ),
    PostingField(
        "category_label", TEXT, "category.label", "Display name of category_tag."
    ),
    PostingField(
        "location_name", TEXT, "location.display_name", "'City, Region' or one place."
    ),
    PostingField(
        "latitude", NUMBER, "latitude", "Degrees north; comes with longitude."
    ),
    PostingField(
        "longitude", NUMBER, "longitude", "Degrees east; comes with latitude."
    ),
    PostingField(
        "salary_min", NUMBER, "salary_min", "Lower pay bound in euros; unit unstated."
    ),
    PostingField(
        "salary_max", NUMBER, "salary_max", "Upper pay bound in euros; unit unstated."
    ),
    PostingField(
        "salary_is_predicted", TEXT, "salary_is_predicted", "'1' for estimated pay."
    ),
    PostingField(
        "contract_type", TEXT, "contract_type", "Such as permanent; hardly ever sent."
    ),
    PostingField(
        "contract_time", TEXT, "contract_time", "Such as full_time; rarely sent."
    ),
    PostingField(
        "created", INSTANT, "created", "Publication time; can be years before the run."
    ),
    PostingField(
        "source_page", TEXT, None, "Result page that listed the posting, such as p3."
    ),
    PostingField(
        "extracted_at", INSTANT, None, "Start of the run that saw the posting."
    ),
)

POSTINGS_SCHEMA = StructType(
    [StructField(field.name, field.data_type) for field in POSTING_FIELDS]
)
POSTING_COLUMNS = tuple(field.name for field in POSTING_FIELDS)
POSTING_NUMERIC_COLUMNS = tuple(
    field.name for field in POSTING_FIELDS if field.data_type == NUMBER
)

# High-cardinality columns, for which the most frequent values are not informative.
FREE_TEXT_COLUMNS = (
    "id",
    "title",
    "description",
    "company",
    "redirect_url",
    "location_name",
)

# Columns that an advertiser can update while a posting is active.
STATE_COLUMNS = ("title", "company", "location_name", "salary_min", "salary_max")

# Documented JSON paths of a raw record. The location hierarchy is not loaded into the raw table.
AREA_PATH = "location.area"
DOCUMENTED_PATHS = (
    *(field.json_path for field in POSTING_FIELDS if field.json_path),
    AREA_PATH,
)

# Scores from 0 to 10 in the workplace questionnaire.
KPI_COLUMNS = ("satisfaction", "recommendation", "loyalty")
ATTRIBUTE_COLUMNS = ("pay", "flexibility", "growth", "leadership", "workload")
SCORE_COLUMNS = KPI_COLUMNS + ATTRIBUTE_COLUMNS

RAW_PAGES_SCHEMA = "file_path string, payload string, landed_at timestamp"
PAGE_RESPONSES_SCHEMA = "run_at timestamp, category string, page_number int, status_code int, payload string"
CATALOGUE_FILES_SCHEMA = "file_path string, payload string"
KPI_SCORES_SCHEMA = "response_id bigint, segment string, " + ", ".join(
    f"{c} int" for c in SCORE_COLUMNS
)
COMPANY_LABELS_SCHEMA = "company string, is_intermediary boolean"
RELEVANCE_TERMS_SCHEMA = "term string, concept string, lang string"
TITLE_LABELS_SCHEMA = "title string, role string, seniority string, lang string"
