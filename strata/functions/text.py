"""Text cleaning and text-to-number conversion as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain decimal number: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

PRICE = DecimalType(12, 2)
RATING = DecimalType(3, 2)
PROFIT = DecimalType(13, 2)


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and newlines stay."""
    return F.trim(c)


def plain_decimal(c: Column, dtype: DecimalType = PRICE) -> Column:
    """Convert feed text to a decimal, rounding half up to the type's scale.

    Only a plain decimal number (after trimming spaces) converts; grouped
    digits such as "1,299.00", "n/a", "" and values too large for the type
    give NULL instead of failing the job.
    """
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(dtype))


def as_text(c: Column) -> Column:
    """Value as text for serving, NULL becoming the empty string."""
    return F.coalesce(c.cast("string"), F.lit(""))
