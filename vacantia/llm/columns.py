"""Column expressions shared by the corpus operators. All of them run natively in the JVM."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.scratch import unique_name

# A word is a run of ASCII alphanumeric or non-ASCII characters. Separators are listed individually
# because Java's regex engine checks those with one table lookup, but ranges with a chain of calls.
_SEPARATOR_CHARS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATOR_CHARS}]+"


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def normalised_words(text: Column) -> Column:
    """Lowercase A-Z and split the text into words on non-alphanumeric ASCII characters."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count words using the same boundaries as ``normalised_words``."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Build a key for joining results to their text, even if ``doc_id`` is null or duplicated."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(null_to_empty("text")))
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once per row and add the given fields, replacing same-named columns."""
    temp_col = unique_name("fields")
    field_cols = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct_col).withColumns(field_cols).drop(temp_col)
