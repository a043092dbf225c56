"""Indonesian display labels for hospital staff."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names for stay classes 0, 1 and 2. The labels also include each class's range in days.
CLASS_NAMES = ("Pendek", "Sedang", "Panjang")
CLASS_LABELS = ("Pendek (≤ 2 hari)", "Sedang (3-5 hari)", "Panjang (> 5 hari)")
# Weekdays start at Monday and months at January.
WEEKDAYS = ("Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu")
MONTHS = (
    "Januari",
    "Februari",
    "Maret",
    "April",
    "Mei",
    "Juni",
    "Juli",
    "Agustus",
    "September",
    "Oktober",
    "November",
    "Desember",
)


def class_name(stay_class: str) -> Column:
    return F.expr(_lookup_name_sql(CLASS_NAMES, stay_class))


def class_label(stay_class: str) -> Column:
    return F.expr(_lookup_name_sql(CLASS_LABELS, stay_class))


def weekday_name(moment: str) -> Column:
    return F.expr(_lookup_name_sql(WEEKDAYS, f"weekday({moment})"))


def month_label(period: str) -> Column:
    """Format '2024-03' as 'Maret 2024'. Strings without a valid month are returned unchanged."""
    month_name = _lookup_name_sql(
        MONTHS, f"try_cast(split_part({period}, '-', 2) AS int) - 1"
    )
    return F.expr(
        f"coalesce({month_name} || ' ' || split_part({period}, '-', 1), {period})"
    )


def _lookup_name_sql(names: Sequence[str], index: str) -> str:
    return f"get(array({', '.join(map(repr, names))}), {index})"
