"""Helpers for generic operators that take a DataFrame and column names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns missing from ``df``."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"No such columns: {missing}. The table has {df.columns}.")


def columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of columns matching any of ``data_types``, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    require_columns(df, [name])
    column = quoted_col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(column), column)
    return column


def as_double(df: DataFrame, name: str) -> Column:
    """Cast the column to double, replacing NaN with null."""
    return nan_to_null(df, name).cast("double")


def content_hash(names: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns, to avoid shuffling long strings.

    Spark's hash skips nulls, so moving a value to an adjacent null column would cause a collision.
    Hashing the null mask first prevents this.
    """
    columns = [quoted_col(name) for name in names]
    return F.xxhash64(F.lit(seed), *map(F.isnull, columns), *columns)
