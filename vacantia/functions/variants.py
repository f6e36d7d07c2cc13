"""Helpers for reading JSON values from variant columns.

Reading JSON with a schema treats a missing key as null and coerces ``"12"`` to 12. Variants preserve
these distinctions, so values are cast only after their JSON type has been checked.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_STATES = ("present", "null", "empty", "absent")

# Integers that overflow BIGINT are stored as decimals with a precision of 19 or more.
_TEXTUAL_TYPE_PATTERN = r"^(?:STRING|BOOLEAN|BIGINT|DECIMAL\((?:19|[23]\d),0\))"
_NUMERIC_TYPE_PATTERN = r"^(?:BIGINT|DOUBLE|DECIMAL)"

# Enough decimal places to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def get_variant_at_path(value: Column | str, path: str) -> Column:
    """Return the variant at a dotted path; SQL null for a missing key or non-object parent."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def json_string(value: Column) -> Column:
    """Return the value of a JSON string; null for other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_text(value: Column) -> Column:
    """Cast a JSON string, integer or boolean to string; null for other types."""
    return F.when(
        F.schema_of_variant(value).rlike(_TEXTUAL_TYPE_PATTERN), value.cast("string")
    )


def json_number(value: Column) -> Column:
    """Cast a JSON number to double; null for other types, including numeric strings."""
    return F.when(
        F.schema_of_variant(value).rlike(_NUMERIC_TYPE_PATTERN), value.cast("double")
    )


def json_integer(value: Column) -> Column:
    """Cast a JSON number with no fraction or exponent to bigint; null for anything else."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_type(value: Column) -> Column:
    """Return the JSON type: string, number, boolean, array, object or ``"null"`` (also if absent)."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type.rlike(_NUMERIC_TYPE_PATTERN), "number")
        .otherwise(F.lower(F.substring_index(variant_type, "<", 1)))
    )


def scalar_text(value: Column) -> Column:
    """Format a string, boolean or number as text without scientific notation; otherwise null."""
    normalised = value.try_cast("double") + 0.0  # Adding 0.0 converts -0.0 to 0.0.
    formatted = F.call_function(
        "format_number", normalised, F.lit(_PLAIN_DECIMAL_FORMAT)
    )
    return F.when(F.schema_of_variant(value) == "DOUBLE", formatted).when(
        json_type(value).isin("string", "number", "boolean"), value.try_cast("string")
    )


def json_state(value: Column) -> Column:
    """Map to ``JSON_STATES``. ``""`` and ``[]`` are empty; ``{}``, 0 and false are present."""
    variant_type = F.schema_of_variant(value)
    has_no_elements = F.try_variant_get(value, "$[0]", "variant").isNull()
    return (
        F.when(variant_type.isNull(), "absent")
        .when(variant_type == "VOID", "null")
        .when((variant_type == "STRING") & (value.try_cast("string") == ""), "empty")
        .when(variant_type.startswith("ARRAY") & has_no_elements, "empty")
        .otherwise("present")
    )
