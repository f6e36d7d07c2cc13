"""Row-level business rules for the raw table, shared by all operators."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia import rules
from vacantia.functions.text import name_key, trim_space
from vacantia.functions.times import days_before


def company_key() -> Column:
    """Return the company name, lowercased and trimmed."""
    return name_key("company")


def city() -> Column:
    """Return the location up to its first comma, trimmed."""
    return trim_space(F.substring_index("location_name", ",", 1))


def is_locatable(country: str = rules.COUNTRY) -> Column:
    """Check whether the location is more specific than the country; null if it is missing."""
    return F.col("location_name") != country


def page_number() -> Column:
    """Extract the page number from ``source_page``, so that p10 sorts after p9."""
    return F.substr("source_page", F.lit(2)).try_cast("bigint")


def below_floor(floor: float = rules.WAGE_FLOOR) -> Column:
    """Check whether the salary is too low to be annual; null if it is missing."""
    return F.col("salary_min") < floor


def annual_salary(floor: float = rules.WAGE_FLOOR) -> Column:
    """Return ``salary_min`` if it is a plausible annual salary, otherwise null."""
    return F.when(~below_floor(floor), F.col("salary_min"))


def is_truncated(max_length: int = rules.MAX_DESCRIPTION_LENGTH) -> Column:
    """Check whether the description length equals the provider's truncation limit."""
    return F.length("description") == max_length


def is_test_record(phrases: Sequence[str] = rules.TEST_TITLE_PHRASES) -> Column:
    """Check whether the title contains any of ``phrases``, ignoring case; false if it is null."""
    title = F.lower(F.coalesce("title", F.lit("")))
    return reduce(
        or_, (title.contains(phrase.lower()) for phrase in phrases), F.lit(False)
    )


def is_mismatch_or_null(
    left: str = "category_tag", right: str = "search_category"
) -> Column:
    """Check whether two columns differ or either is null."""
    return F.coalesce(F.col(left) != F.col(right), F.lit(True))


def is_older_than(days: int, as_of: Column | str) -> Column:
    """Check whether the posting was published strictly more than ``days`` before ``as_of``."""
    return F.col("created") < days_before(as_of, days)


def age_counts(
    as_of: Column | str, days: Sequence[int] = rules.AGE_THRESHOLD_DAYS
) -> list[Column]:
    """Build one count per age threshold, named like ``older_than_30d`` or ``older_than_1y``."""
    labels = [f"{age // 365}y" if age and age % 365 == 0 else f"{age}d" for age in days]
    return [
        F.count_if(is_older_than(age, as_of)).alias(f"older_than_{label}")
        for age, label in zip(days, labels)
    ]
