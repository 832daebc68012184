"""Number parsing and exact arithmetic on quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftrace.model import QUANTITY_TYPE

# An optional minus sign, 1 to 15 digits and up to 3 decimal places, with optional surrounding spaces.
_NUMBER_PATTERN = r"^ *-?[0-9]{1,15}(\.[0-9]{1,3})? *\z"


def parse_number(text: Column) -> Column:
    """Parse `text` as a quantity, returning null for invalid input such as `abc`, `5-` or `1e3`."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(QUANTITY_TYPE))


def parse_whole_number(text: Column) -> Column:
    """Parse `text` with `parse_number` and truncate toward zero."""
    return parse_number(text).cast("long")


def parse_stock_quantity(text: Column) -> Column:
    """Parse `text` with `parse_number` after removing the thousands separators used in stock exports."""
    return parse_number(F.replace(text, F.lit(","), F.lit("")))


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls in `value` with 0."""
    return F.coalesce(value, F.lit(0))


def sum_quantity(value: Column | str) -> Column:
    """Aggregate function: sum a quantity, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value)).cast(QUANTITY_TYPE)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient, truncated toward zero."""
    return F.call_function("div", dividend, divisor)


def percent(part: Column, total: Column) -> Column:
    """Return a positive `part` as a percentage of `total`, rounded half up to one decimal place."""
    tenths = integer_divide(part * 2000 + total, total * 2)
    return (tenths.cast("decimal(5,0)") / 10).cast("decimal(4,1)")


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows that satisfy `condition`."""
    return F.avg(condition.cast("double"))
