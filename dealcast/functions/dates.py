"""Strict date parsing. Guessing an ambiguous format could silently put a deal in the wrong year."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(text: Column | str) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format; return null for anything else."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
