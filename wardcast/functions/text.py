"""Column expressions for trimming, matching and formatting strings."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast.functions.expressions import sql_literal

# Characters with the Unicode White_Space property. Spark's default trim only removes the space character.
WHITE_SPACE = string.whitespace + "".join(
    map(
        chr,
        (
            0x0085,
            0x00A0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def trim_whitespace(text: str) -> Column:
    """Strip leading and trailing Unicode whitespace. Null input returns null."""
    # Fast path: most values start and end with visible ASCII, and checking that is ten times cheaper than trimming.
    visible_ascii = f"X'{bytes(range(ord('!'), ord('~') + 1)).hex()}'"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND contains({visible_ascii}, substr(binary({text}), -1))"
    return F.expr(
        f"if({is_trimmed}, {text}, btrim({text}, {sql_literal(WHITE_SPACE)}))"
    )


def contains_phrase(text: str, phrase: str) -> Column:
    """Check for the phrase case-insensitively; null for null input. An exact-case match skips the regex."""
    return F.expr(
        f"contains({text}, {sql_literal(phrase)}) OR {text} RLIKE {sql_literal('(?iu)' + re.escape(phrase))}"
    )


def icd_chapter(code: str) -> Column:
    """Return the uppercased first character of a trimmed diagnosis code, or null if the code is null or empty."""
    # Avoid upper() for ASCII: its first call in each JVM spends seconds loading case-mapping tables.
    return F.expr(f"""CASE WHEN ascii({code}) > 127 THEN upper(left({code}, 1))
            WHEN {code} >= 'a' THEN translate(left({code}, 1), '{string.ascii_lowercase}', '{string.ascii_uppercase}')
            WHEN {code} != '' THEN left({code}, 1) END""")


def to_csv_line(fields: str) -> Column:
    """Serialize a string array as one CSV record, doubling quotes and writing nulls as empty fields."""
    escaped = r"""if(field RLIKE r'[",\r\n]', concat('"', replace(field, '"', '""'), '"'), field)"""
    return F.expr(f"array_join(transform({fields}, field -> {escaped}), ',', '')")
