"""Parse ages in years from the hospital's notation (``47 Th 2 Bl 9 Hr``), plain numbers or form fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

NEONATE_AGE_THRESHOLD_YEARS = 0.1

# Indonesian abbreviations for years, months and days, mapped to the number of units per year.
UNITS_PER_YEAR = {"Th": 1, "Bl": 12, "Hr": 365}
# Maximum valid years, months and days on an intake form.
FORM_AGE_LIMITS = (120, 11, 30)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_AGE_UNIT_PATTERN = rf"(?i)\d{_WHITESPACE_PATTERN}(?:{'|'.join(UNITS_PER_YEAR)})"
_STANDARD_AGE_PATTERN = r"\A\d\d?\d? Th \d\d? Bl \d\d? Hr\z"
# Stricter than Spark's cast, which also accepts 'nan', 'inf' and '3d'.
_DECIMAL_PATTERN = rf"\A{_WHITESPACE_PATTERN}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){_WHITESPACE_PATTERN}\z"


def has_age_units(text: str) -> Column:
    """Return whether the string contains a number followed by a year, month or day unit."""
    return F.expr(f"{text} RLIKE r'{_AGE_UNIT_PATTERN}'")


def parse_age(text: str) -> Column:
    """Parse an age string into years, returning null if it is invalid.

    Each unit uses the first digit sequence directly preceding it, so '1.5 Th' parses as 5. The total is rounded
    to 4 decimal places. A string without units must be a finite decimal number, which is not rounded.
    """
    # Fast path: nearly all ages use the standard format, so split on spaces to avoid three regex extractions.
    split_parts = (
        f"int(substring_index(substring_index({text}, ' ', {position}), ' ', -1))"
        for position in (1, 3, 5)
    )
    regex_parts = (
        rf"double('0' || regexp_extract({text}, r'(?i)(?<!\d)(\d++){_WHITESPACE_PATTERN}{unit}'))"
        for unit in UNITS_PER_YEAR
    )
    numeric_age = f"try_cast(regexp_extract({text}, r'{_DECIMAL_PATTERN}') AS double)"
    fallback = f"if({text} RLIKE r'{_AGE_UNIT_PATTERN}', {_to_years_sql(regex_parts)}, {numeric_age})"
    finite_fallback = f"get(array_remove(array_remove(array({fallback}), double('inf')), double('-inf')), 0)"
    return F.expr(
        f"if({text} RLIKE r'{_STANDARD_AGE_PATTERN}', {_to_years_sql(split_parts)}, {finite_fallback})"
    )


def parse_age_lenient(text: str) -> Column:
    """Parse an age for scoring, defaulting to 0 for invalid input because every row needs a prediction."""
    return F.coalesce(parse_age(text), F.lit(0.0))


def age_from_parts(years: str, months: str, days: str) -> Column:
    """Compute age in years to 4 decimal places. Null fields count as 0; any out-of-range field gives null."""
    parts = [f"coalesce({field}, 0)" for field in (years, months, days)]
    in_range = " AND ".join(
        f"{part} >= 0 AND {part} <= {limit}"
        for part, limit in zip(parts, FORM_AGE_LIMITS)
    )
    return F.expr(f"if({in_range}, {_to_years_sql(parts)}, NULL)")


def is_neonate(age: str, below: float = NEONATE_AGE_THRESHOLD_YEARS) -> Column:
    """Flag neonates, whose predictions are less reliable because they are rare in the training data."""
    return F.expr(f"{age} < {float(below)}D")


def _to_years_sql(parts: Iterable[str]) -> str:
    total = " + ".join(
        f"{part} / {per_year}" for part, per_year in zip(parts, UNITS_PER_YEAR.values())
    )
    return f"rint(({total}) * 1e4) / 1e4"
