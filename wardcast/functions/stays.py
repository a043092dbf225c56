"""Timestamp parsing and length-of-stay expressions. Timestamps are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast.functions.expressions import sql_literal
from wardcast.schema import LONG, MEDIUM, SHORT

# Inclusive upper bounds, in days, for short and medium stays.
CLASS_BOUNDS = (2, 5)

_SECONDS_PER_DAY = 86_400
# Checks the format only. The cast rejects out-of-range days, hours, minutes and seconds.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: str, other_formats: tuple[str, ...] = ()) -> Column:
    """Parse a timestamp in strict 'yyyy-MM-dd HH:mm:ss' format or a fallback Spark pattern; null if invalid."""
    parse_exprs = [
        f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"
    ]
    for pattern in map(sql_literal, other_formats):
        parse_exprs.append(
            f"if(try_to_timestamp({text}, {pattern}) IS NULL, NULL, to_timestamp_ntz({text}, {pattern}))"
        )
    return F.expr(f"coalesce({', '.join(parse_exprs)})")


def stay_days(admitted: str, discharged: str) -> Column:
    """Return the length of stay in 24-hour days, rounded down: 23:00 to 01:00 is 0, and minus one hour is -1."""
    return F.expr(
        f"int(floor(bigint(({discharged}) - ({admitted})) / {_SECONDS_PER_DAY}))"
    )


def stay_class(days: str, bounds: tuple[int, int] = CLASS_BOUNDS) -> Column:
    """Classify a length of stay as short (0), medium (1) or long (2). Null input returns null."""
    short_max, medium_max = bounds
    return F.expr(
        f"CASE WHEN {days} <= {short_max} THEN {SHORT} WHEN {days} <= {medium_max} THEN {MEDIUM} "
        f"WHEN {days} > {medium_max} THEN {LONG} END"
    )


def month_period(timestamp: str) -> Column:
    """Format a timestamp as 'yyyy-MM'. Unlike date_format, this never converts through the session time zone."""
    return F.expr(f"left(string(date({timestamp})), 7)")
