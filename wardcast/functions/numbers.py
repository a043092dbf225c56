"""Rounding (always half-even) and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_percent(probability: str) -> Column:
    """Convert a probability to a percentage with one decimal place."""
    return F.expr(f"rint(({probability}) * 1e3) / 10")


def round_quotient(numerator: str, denominator: str, digits: int) -> Column:
    """Divide two integers and round in decimal arithmetic so that ties are exact. Division by zero gives null."""
    quotient = f"try_divide(cast({numerator} AS decimal(20,0)), cast({denominator} AS decimal(20,0)))"
    return F.expr(f"double(bround({quotient}, {digits}))")


def round_score(score: Column | str, digits: int = 4) -> Column:
    """Round a count-based score in [0, 1], casting to decimal first to remove floating-point error."""
    column = F.expr(score) if isinstance(score, str) else score
    return F.bround(column.cast("decimal(20,14)"), digits).cast("double")


def format_decimal(number: str) -> Column:
    """Format a double in its shortest fixed-point form, with at least one decimal place: '47.0', '0.0001'."""
    # Java prints some large doubles with redundant digits, so use the lowest precision that round-trips.
    candidates = f"transform(sequence(0, 16), places -> format_string('%.' || places || 'E', {number}))"
    shortest = (
        f"slice(filter({candidates}, written -> double(written) = {number}), 1, 1)"
    )
    exponent = "int(substring_index(written, 'E', -1))"
    digits = "regexp_replace(written, '[-.]|E.*', '')"
    negative_exp_form = f"'0.' || repeat('0', -{exponent} - 1) || {digits}"
    padded_digits = f"rpad({digits}, greatest(length({digits}), {exponent} + 2), '0')"
    positive_exp_form = (
        f"overlay({padded_digits} PLACING '.' FROM {exponent} + 2 FOR 0)"
    )
    fixed_point = f"transform({shortest}, written -> if({exponent} < 0, {negative_exp_form}, {positive_exp_form}))[0]"
    return F.expr(
        f"if(contains(string({number}), 'E'), if({number} < 0, '-', '') || {fixed_point}, string({number}))"
    )
