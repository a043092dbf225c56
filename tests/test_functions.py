import csv
import io
import sys
from datetime import datetime

import numpy as np

from tests.support import create_df
from wardcast.functions import ages, labels, numbers, stays, text


def assert_column_function(spark, function, input_types: list[str], cases: dict):
    """Assert that a column function maps each key of ``cases`` (the inputs) to its value (the expected result)."""
    schema = {f"x{i}": data_type for i, data_type in enumerate(input_types)}
    rows = [
        dict(zip(schema, case if isinstance(case, tuple) else [case])) for case in cases
    ]
    results = [
        row[0]
        for row in create_df(spark, rows, schema).select(function(*schema)).collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_trim_removes_exactly_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()} - set(
        separators
    )
    cases = {f"{space}a{space}b{space}{space}": f"a{space}b" for space in spaces}
    unchanged = ["\N{ZERO WIDTH SPACE}a", separators, "à", "…", "", None]
    assert_column_function(
        spark,
        text.trim_whitespace,
        ["string"],
        cases | {value: value for value in unchanged} | {" \t": ""},
    )


def test_icd_chapter_is_uppercased_first_character(spark):
    assert_column_function(
        spark,
        text.icd_chapter,
        ["string"],
        {"j18.9": "J", "0A": "0", "é": "É", "": None, None: None},
    )


def test_phrase_match_is_literal_and_case_insensitive(spark):
    cases = {"x A.b (C) y": True, "aXb (c)": False, None: None}
    assert_column_function(
        spark, lambda column: text.contains_phrase(column, "a.b (c)"), ["string"], cases
    )


def test_csv_line_round_trips(spark):
    fields = ["plain", 'say "hi"', "a,b", "two\nlines", "\r", " padded ", None, "100%"]
    line = (
        spark.createDataFrame([(fields,)], "fields array<string>")
        .select(text.to_csv_line("fields"))
        .first()[0]
    )
    assert next(csv.reader(io.StringIO(line, newline=""))) == [
        field or "" for field in fields
    ]


def test_strict_age_parsing(spark):
    valid = {
        "31 Th 4 Bl 13 Hr": 31.3689,
        "13 hr 4BL 31\tth": 31.3689,
        "1 Hr": 0.0027,
        "6 bln": 0.5,
        "1.5 Th": 5.0,
        "0 Th (ibu 30 Th)": 0.0,
        " 42.123456\n": 42.123456,
        "-1": -1.0,
        "1e2": 100.0,
    }
    invalid = [
        "31 Tahun",
        "4,5",
        "nan",
        "Infinity",
        "3d",
        "0x10",
        "1e999",
        "9" * 400 + " Th",
        ".",
        "",
        None,
    ]
    assert_column_function(
        spark, ages.parse_age, ["string"], valid | dict.fromkeys(invalid)
    )


def test_lenient_age_parsing_defaults_to_zero(spark):
    assert_column_function(
        spark,
        ages.parse_age_lenient,
        ["string"],
        {"2TH": 2.0, "31 Tahun": 0.0, None: 0.0},
    )


def test_age_from_form_fields(spark):
    cases = {(31, 4, 13): 31.3689, (None, None, None): 0.0, (120, 11, 30): 120.9989}
    invalid = [(121, 0, 0), (0, 12, 0), (0, 0, 31), (-1, 0, 0)]
    assert_column_function(
        spark, ages.age_from_parts, ["int"] * 3, cases | dict.fromkeys(invalid)
    )


def test_neonate_age_threshold(spark):
    assert_column_function(
        spark, ages.is_neonate, ["double"], {0.0999: True, 0.1: False, -1.0: True}
    )


def test_parse_timestamp_requires_exact_format_and_valid_datetime(spark):
    valid = {
        str(timestamp): timestamp
        for timestamp in (
            datetime(2024, 2, 29, 23, 59, 59),
            datetime(2024, 3, 10, 2, 30),
        )
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-1-01 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:60",
        "",
        None,
    ]
    assert_column_function(
        spark, stays.parse_timestamp, ["string"], valid | dict.fromkeys(invalid)
    )


def test_parse_timestamp_accepts_additional_formats(spark):
    cases = {
        "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-01-01 00:00:00": datetime(2024, 1, 1),
        "?": None,
    }
    assert_column_function(
        spark,
        lambda column: stays.parse_timestamp(column, ("dd/MM/yyyy HH:mm",)),
        ["string"],
        cases,
    )


def test_length_of_stay_is_elapsed_days_rounded_down(spark):
    cases = {
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1)): 0,
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 1, 22)): -1,
        (datetime(2024, 3, 9, 12), datetime(2024, 3, 10, 12)): 1,
        (datetime(2024, 1, 1), None): None,
    }
    assert_column_function(spark, stays.stay_days, ["timestamp_ntz"] * 2, cases)


def test_stay_classes(spark):
    assert_column_function(
        spark, stays.stay_class, ["int"], {0: 0, 2: 0, 3: 1, 5: 1, 6: 2, None: None}
    )


def test_labels(spark):
    weekdays = {datetime(2024, 3, 4): "Senin", datetime(2024, 3, 10): "Minggu"}
    assert_column_function(spark, labels.weekday_name, ["timestamp_ntz"], weekdays)
    assert_column_function(
        spark,
        labels.month_label,
        ["string"],
        {"2024-03": "Maret 2024", "ALL": "ALL", "2024-13": "2024-13"},
    )
    assert_column_function(
        spark,
        labels.class_label,
        ["int"],
        {0: "Pendek (≤ 2 hari)", 2: "Panjang (> 5 hari)", -1: None},
    )


def test_quotients_round_half_to_even(spark):
    cases = {
        (25, 4): 6.2,
        (27, 20): 1.4,
        (33, 20): 1.6,
        (25 * 10**12 + 1, 4 * 10**12): 6.3,
        (1, 0): None,
    }
    assert_column_function(
        spark,
        lambda numerator, denominator: numbers.round_quotient(
            numerator, denominator, 1
        ),
        ["bigint"] * 2,
        cases,
    )


def test_scores_round_half_to_even_despite_floating_point_error(spark):
    assert_column_function(
        spark,
        numbers.round_score,
        ["double"],
        {0.03125000000000001: 0.0312, 0.09374999999999999: 0.0938, 1.0: 1.0},
    )


def test_format_decimal_avoids_scientific_notation(spark):
    values = [
        47.0,
        0.0027,
        0.0001,
        -0.000015,
        1e7,
        12345678.9,
        -1.5e12,
        1e-30,
        2e23,
        1e23,
        5e-324,
        2**63 / 3,
        1.7e308,
    ]
    assert_column_function(
        spark,
        numbers.format_decimal,
        ["double"],
        {x: np.format_float_positional(x, trim="0") for x in values},
    )
