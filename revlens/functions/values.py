"""Column expressions that turn the delivered text fields into typed values.

Every source column arrives as text. These helpers are plain Spark SQL
expressions, so they stay inside whole-stage code generation and never
fail a job on a bad value: anything that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats a review or check-in time may take; a date alone means midnight.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str) -> Column:
    """Trimmed text read as a double; null when it is not a number.

    A cast alone would also take a Java type suffix, as in ``4d``.
    """
    text = F.trim(_col(c))
    return F.when(~text.rlike("[dDfF]$"), text.try_cast("double"))


def to_whole(c: Column | str) -> Column:
    """Trimmed text read as a whole number (bigint); null otherwise."""
    return F.trim(_col(c)).try_cast("bigint")


def parse_local_time(c: Column | str, date_only: bool = True) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' (or 'yyyy-MM-dd' at midnight) into timestamp_ntz.

    The value is a wall-clock time without zone. It is parsed in the session
    time zone and converted straight back, which is exact in a UTC session.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(TIME_FORMAT))
    if date_only:
        parsed = F.coalesce(parsed, F.try_to_timestamp(c, F.lit(DATE_FORMAT)))
    return parsed.cast("timestamp_ntz")


def star_label(stars: Column | str) -> Column:
    """Training label from a numeric star value: 1.0 for 4 or 5, 0.0 for 1 or 2, else null."""
    s = _col(stars)
    return (
        F.when(s.isin(4.0, 5.0), F.lit(1.0))
        .when(s.isin(1.0, 2.0), F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )


def split_list(c: Column | str) -> Column:
    """Split a comma separated list, trim the elements and drop blank ones.

    A null list gives null; callers that need an empty array coalesce.
    """
    parts = F.split(_col(c), ",")
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != F.lit(""))


def distinct_list(c: Column | str) -> Column:
    """Like split_list, with repeated elements removed (first occurrence kept)."""
    return F.array_distinct(split_list(c))


def list_length(c: Column | str) -> Column:
    """Number of non-blank comma separated elements; 0 for null or empty text."""
    return F.coalesce(F.size(split_list(c)), F.lit(0)).cast("bigint")
