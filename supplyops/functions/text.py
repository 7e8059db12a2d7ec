"""Text standardisation."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, translate, trim, upper


def clean_upper(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to upper case. Tabs and other whitespace are preserved."""
    return upper(trim(text))


def clean_lower(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to lower case."""
    return lower(trim(text))


def says_true(text: Column | str) -> Column:
    """Check whether a string equals "true", ignoring case. Returns false for null."""
    return lower(text).eqNullSafe("true")


def header_name(header: Column | str) -> Column:
    """The column name for a CSV header: "Order Date (DateOrders)" gives order_date_dateorders."""
    return translate(lower(header), " /()", "__")
