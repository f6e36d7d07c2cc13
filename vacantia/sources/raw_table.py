"""Manage the raw table in Spark's catalog, with a documented schema and validated loads.

Each load is one version of a ``VersionedTable``, partitioned by ``rejected``. The catalog points at
the accepted partition, and rejects go to a sibling partition. Both are therefore written in a
single pass over the page files and published together.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vacantia.functions.columns import quoted_col
from vacantia.operators.shaping import aggregate_rows, make_struct
from vacantia.schema import POSTING_FIELDS, POSTINGS_SCHEMA
from vacantia.sources import folders
from vacantia.sources.pages import VALIDATION_FIELDS
from vacantia.sources.tables import VersionedTable

# The presence of this checkpoint folder identifies a table written by a stream.
STREAM_CHECKPOINT = "_checkpoint"

TABLE_DESCRIPTION = (
    "Job postings as the provider sent them: one row each time a run saw a posting. "
    "Repeats, test records and odd salaries are kept; cleaning happens in staging."
)

# Parquet tables do not preserve NOT NULL, so the constraint is stored in the column metadata.
DESCRIBED_SCHEMA = StructType(
    [
        StructField(
            name,
            data_type,
            metadata={"comment": description, "mandatory": name == "id"},
        )
        for name, data_type, _, description in POSTING_FIELDS
    ]
)


class LoadRefused(Exception):
    """A load was rejected and the table is unchanged. ``outcome`` is the reason code to log."""

    outcome = "refused"


class SchemaMismatchError(LoadRefused):
    """The input columns do not match the table schema."""

    outcome = "schema_mismatch"

    def __init__(self, missing: list[str], unexpected: list[str], mistyped: list[str]):
        super().__init__(
            f"Missing: {missing}. Unexpected: {unexpected}. Wrong type: {mistyped}."
        )
        self.missing = missing
        self.unexpected = unexpected
        self.mistyped = mistyped


class TableNotEmptyError(LoadRefused):
    """The table already contains rows and ``replace`` was not set."""

    outcome = "not_empty"


class MissingIdError(LoadRefused):
    """One or more input rows have a null id."""

    outcome = "missing_id"


@dataclass(frozen=True)
class RawTable:
    """A catalog table backed by versioned storage."""

    name: str
    storage: VersionedTable

    def read(self) -> DataFrame:
        """Read the table through the catalog, as a SQL query would."""
        return self.storage.spark.table(self.name)

    def follow_storage(self) -> None:
        """Set the catalog location to the accepted partition of the latest published version."""
        if version := self.storage.current_version():
            spark = self.storage.spark
            accepted_path = f"{version}/rejected=false"
            folders.make_dirs(spark, accepted_path)
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :accepted",
                args={"name": self.name, "accepted": accepted_path},
            )


def register_raw_table(
    spark: SparkSession, name: str, location: str, subfolder: str = ""
) -> None:
    """Register a folder, or one of its subfolders, as a raw table with column descriptions.

    An existing catalog entry is kept if its location is within that folder. Otherwise the name
    belongs to an unrelated table, and the load is rejected.
    """
    location = folders.qualify_path(spark, location)
    if not spark.catalog.tableExists(name):
        data_path = f"{location}/{subfolder}"
        folders.make_dirs(spark, data_path)
        spark.catalog.createTable(
            name, data_path, "parquet", DESCRIBED_SCHEMA, TABLE_DESCRIPTION
        )
        return
    details_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
    )
    table_path = {key: value for key, value, _ in details_df.collect()}.get(
        "Location", ""
    )
    if not unquote(f"{table_path}/").startswith(unquote(f"{location}/")):
        raise LoadRefused(
            f"The table {name} is stored at {table_path!r}, not in {location}."
        )


def create_raw_table(spark: SparkSession, name: str, location: str) -> RawTable:
    """Create an empty raw table, or reuse the one already stored at ``location``."""
    if folders.exists(spark, f"{location}/{STREAM_CHECKPOINT}"):
        raise LoadRefused(f"{location} is being filled by a stream.")
    register_raw_table(spark, name, location, "empty")
    table = RawTable(name, VersionedTable(spark, folders.qualify_path(spark, location)))
    table.follow_storage()
    return table


def enforce_schema(df: DataFrame, schema: StructType = DESCRIBED_SCHEMA) -> DataFrame:
    """Select columns in schema order, or raise ``SchemaMismatchError`` listing the differences."""
    actual = Counter(df.columns)
    expected = Counter(schema.names)
    mistyped = [
        name
        for name in actual & expected
        if df.schema[name].dataType != schema[name].dataType
    ]
    if actual != expected or mistyped:
        raise SchemaMismatchError(
            sorted(expected - actual), sorted(actual - expected), sorted(mistyped)
        )
    return df.select(*schema.names)


def load_table(df: DataFrame, table: RawTable, replace: bool = False) -> int:
    """Load an empty table, or overwrite it if ``replace`` is set, and return the new row count.

    A rejected or failed load leaves the table unchanged.
    """
    conformed_df = enforce_schema(df, table.read().schema)
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in VALIDATION_FIELDS
    }
    load_validated(conformed_df.withColumns(null_columns), table, replace)
    return table.read().count()


def load_validated(
    validated_df: DataFrame, table: RawTable, replace: bool = False
) -> DataFrame:
    """Load ``validate_files`` output like ``load_table``; return stored rows, including rejects."""

    def require_ids(stored_df: DataFrame) -> None:
        if not stored_df.filter(~F.col("rejected") & F.isnull("id")).isEmpty():
            raise MissingIdError(
                f"{table.name} was left as it is: id is null in some of the rows."
            )

    enforce_schema(validated_df.drop(*VALIDATION_FIELDS.names), table.read().schema)
    if not replace and not table.read().isEmpty():
        raise TableNotEmptyError(
            f"{table.name} holds rows; ask for a replacement to reload it."
        )
    stored_df = write_audit_publish(validated_df, table.storage, audit=require_ids)
    table.follow_storage()
    return stored_df


def write_audit_publish(
    validated_df: DataFrame,
    storage: VersionedTable,
    audit: Callable[[DataFrame], None] | None = None,
    source: str = "",
) -> DataFrame:
    """Write accepted and rejected rows in one pass, and publish them if they pass the audit."""
    flagged_df = validated_df.withColumn("rejected", F.isnotnull("reason"))
    return storage.replace(
        flagged_df, partition_by=["rejected"], audit=audit, source=source
    )


def read_current_load(storage: VersionedTable) -> DataFrame:
    """Read the current load's accepted and rejected rows from storage, bypassing the catalog."""
    return storage.read(StructType([*POSTINGS_SCHEMA, *VALIDATION_FIELDS])).drop(
        "rejected"
    )


def build_data_dictionary(spark: SparkSession, name: str) -> DataFrame:
    """Return one row per table column, with its current schema metadata and non-null count."""
    df = spark.table(name)
    entries = [
        make_struct(
            column_name=field.name,
            ordinal=ordinal,
            data_type=field.dataType.simpleString(),
            mandatory=field.metadata.get("mandatory", not field.nullable),
            description=field.metadata.get("comment", ""),
            present_rows=F.count(quoted_col(field.name)),
            total_rows=F.count("*"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return aggregate_rows(df, entries)
