"""Hours named by staged files and tweet creation times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A staged tweet file is named for its UTC hour: ten digits yyyyMMddHH and ".txt".
HOUR_FILE_NAME = r"^[0-9]{10}\.txt$"
HOUR_FORMAT = "yyyyMMddHH Z"

# Tweet creation time as written by the source, e.g. "Sat Mar 01 09:14:07 +0000 2031".
CREATED_AT_SHAPE = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_base_name(file_name: Column | str) -> Column:
    """Last path segment of a file name."""
    return F.substring_index(_col(file_name), "/", -1)


def staged_hour(file_name: Column | str) -> Column:
    """The UTC hour a staged file is named for, or null for any other file name.

    Invalid hours such as ``2031022900`` in a non-leap year give null.
    """
    base = file_base_name(file_name)
    return F.when(
        base.rlike(HOUR_FILE_NAME),
        F.try_to_timestamp(F.concat(F.substring(base, 1, 10), F.lit(" +0000")), F.lit(HOUR_FORMAT)),
    )


def utc_hour(time: Column | str) -> Column:
    """The start of a timestamp's UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(time)) / 3600) * 3600)


def created_at_timestamp(text: Column | str) -> Column:
    """Parse a tweet creation time; text of any other shape gives null.

    The weekday name is checked by shape and then skipped, since Spark parses no
    day-of-week field.
    """
    col = _col(text)
    return F.when(
        col.rlike(CREATED_AT_SHAPE),
        F.try_to_timestamp(F.substring(col, 5, 64), F.lit(CREATED_AT_FORMAT)),
    )
