"""DuckDB SQL fragments shared by the query modules."""

from wardcast.schema import CATEGORIES, FEATURES

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
CLASS_NAME = "['Pendek', 'Sedang', 'Panjang']"
FEATURE_LIST = ", ".join(FEATURES)
CATEGORY_LIST = ", ".join(CATEGORIES)


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def month(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m')"


def count(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def class_counts(column: str = "los_class") -> str:
    return ", ".join(
        f"{count(f'{column} = {k}')} AS n_{name}"
        for k, name in enumerate(("short", "medium", "long"))
    )


def quotient(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL that divides two integers and rounds half to even using integer arithmetic."""
    dividend = f"(({numerator})::HUGEINT * {10**digits})"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    rounds_up = (
        f"2 * ({dividend} % {divisor}) + ({dividend} // {divisor}) % 2 > {divisor}"
    )
    return f"(({dividend} // {divisor} + ({rounds_up})::INT)::DOUBLE / {10**digits})"


def score(value: str) -> str:
    return quotient(f"round(({value}) * 1e14)", str(10**14), 4)


def age(text: str) -> str:
    years, months, days = (
        f"coalesce(try_cast(regexp_extract({text}, '(?i)([0-9]+){WHITESPACE_PATTERN}*{unit}', 1) AS DOUBLE), 0)"
        for unit in ("Th", "Bl", "Hr")
    )
    numeric_age = f"try_cast({trim(text)} AS DOUBLE)"
    return rf"""CASE
        WHEN regexp_matches({text}, '(?i)[0-9]{WHITESPACE_PATTERN}*(Th|Bl|Hr)') THEN round({years} + {months} / 12 + {days} / 365, 4)
        WHEN regexp_full_match({trim(text)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite({numeric_age})
            THEN {numeric_age} END"""


def unpivot_categories(table: str) -> str:
    """Build SQL that unpivots the six categorical columns into (feature, category) rows, keeping all source columns."""
    selects = (
        f"SELECT '{name}' AS feature, {name} AS category, * FROM {table}"
        for name in CATEGORIES
    )
    return f"({' UNION ALL '.join(selects)})"


def codes(alias: str) -> str:
    """Build SQL that maps the six categorical columns to their vocabulary codes, or -1 if unknown."""
    return ", ".join(
        f"""coalesce((SELECT category_code FROM model_vocabulary
            WHERE feature = '{name}' AND category = {alias}.{name}), -1) AS {name}"""
        for name in CATEGORIES
    )


def reached_leaves(encoded_sql: str, model_name: str) -> str:
    """Build SQL that traverses each tree from its root to find each encoded row's leaf. Rows must have a row_id."""
    feature_cases = " ".join(f"WHEN '{name}' THEN e.{name}" for name in FEATURES)
    return f"""(
        WITH RECURSIVE
        encoded AS MATERIALIZED ({encoded_sql}),
        nodes AS MATERIALIZED (SELECT * FROM model_nodes WHERE model_name = '{model_name}'),
        walk(row_id, tree_no, node_no) AS (
            SELECT row_id, unnest((SELECT list(tree_no) FROM nodes WHERE node_no = 0)), 0 FROM encoded
            UNION ALL
            SELECT row_id, tree_no, if(CASE feature {feature_cases} END <= threshold, left_no, right_no)
            FROM walk JOIN nodes USING (tree_no, node_no) JOIN encoded e USING (row_id) WHERE left_no != -1
        )
        SELECT row_id, tree_no, node_no, scores FROM walk JOIN nodes USING (tree_no, node_no) WHERE left_no = -1
    )"""


def predictions(encoded_sql: str, model_name: str = "boosting") -> str:
    """Build SQL that computes p_short, p_medium, p_long and predicted_class for each row_id."""
    short_score, medium_score, long_score = (
        f"exp(sum(scores[{k}]))" if model_name == "boosting" else f"avg(scores[{k}])"
        for k in (1, 2, 3)
    )
    normalizer = "(a + b + c)" if model_name == "boosting" else "1"
    return f"""(
        SELECT row_id, a / {normalizer} AS p_short, b / {normalizer} AS p_medium, c / {normalizer} AS p_long,
            CASE WHEN a >= b AND a >= c THEN 0 WHEN b >= c THEN 1 ELSE 2 END AS predicted_class
        FROM (SELECT row_id, {short_score} AS a, {medium_score} AS b, {long_score} AS c FROM {reached_leaves(encoded_sql, model_name)} GROUP BY row_id)
    )"""
