"""Column expressions for strings, ages, stays, labels and rounding. All run in the JVM, without Python UDFs.

Inputs are column names or SQL expressions, so ``parse_age("age_text")`` and ``month_period("max(admitted_at)")``
both work.
"""
