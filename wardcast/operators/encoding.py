"""Categorical encoding: fit a vocabulary and map between category strings and the integer codes used by models."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.ages import age_from_parts, is_neonate, parse_age
from wardcast.functions.expressions import named_exprs, sql_literal
from wardcast.operators.joins import look_up
from wardcast.operators.statistics import unpivot_categories
from wardcast.schema import (
    SCORING_INPUTS,
    STANDARD_FEATURES,
    VOCABULARY,
    Features,
    quote_identifier,
    require_columns,
)

UNSEEN_CODE = -1
# Maximum entries per feature to inline in the query plan as a map literal, which Spark searches linearly.
MAX_INLINE_ENTRIES = 512


class Vocabulary:
    """A lookup table of (feature, category, category_code) for encoding and decoding.

    Features verified to have low cardinality are looked up in a map literal, without a join. All others use
    a join that is resistant to skew from a dominant category.
    """

    def __init__(
        self,
        entries: DataFrame,
        max_inline_entries: int = MAX_INLINE_ENTRIES,
        features: Features = STANDARD_FEATURES,
    ):
        self.entries = entries.selectExpr(*VOCABULARY)
        self.features = features
        self._max_inline_entries = max_inline_entries

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add <feature>_code by exact match (-1 for unseen or null values) and the has_unknown flag."""
        encoded = self._translate(
            df, "category", "category_code", "code", default=str(UNSEEN_CODE)
        )
        return encoded.withColumn(
            "has_unknown", F.lit(UNSEEN_CODE).isin(*map(F.col, self.features.codes))
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace categories with their codes."""
        return self._replace_categories(self.with_codes(df), df.columns, "code")

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace codes with their categories. Codes missing from the vocabulary are cast to strings."""
        decoded = self._translate(
            df, "category_code", "category", "text", default="string({feature})"
        )
        return self._replace_categories(decoded, df.columns, "text")

    @cached_property
    def _inline_entries(self) -> dict[str, list[dict]]:
        """The entries of each low-cardinality feature, with categories formatted as SQL literals."""
        names, limit = self.features.categories, self._max_inline_entries
        if len(entries := self.entries.limit(limit + 1).collect()) > limit:
            cardinalities = dict(self.entries.groupBy("feature").count().collect())
            names = [name for name in names if cardinalities.get(name, 0) <= limit]
            entries = self.entries.filter(F.col("feature").isin(names)).collect()
        entries = [
            entry.asDict() | {"category": sql_literal(entry.category)}
            for entry in entries
        ]
        return {
            name: [entry for entry in entries if entry["feature"] == name]
            for name in names
        }

    def _translate(
        self, df: DataFrame, key: str, value: str, suffix: str, default: str
    ) -> DataFrame:
        require_columns(df, self.features.categories, "The table")
        columns = {}
        for name in self.features.categories:
            if name in self._inline_entries:
                pairs = [
                    f"{entry[key]}, {entry[value]}"
                    for entry in self._inline_entries[name]
                ]
                lookup = (
                    f"try_element_at(map({', '.join(pairs)}), {name})"
                    if pairs
                    else "NULL"
                )
            else:
                lookup = f"{name}_{suffix}"
                entries = self.entries.filter(f"feature = '{name}'").select(
                    *named_exprs(**{name: key, lookup: value})
                )
                df = look_up(df, entries, [name], row_key="*", how="left")
            columns[f"{name}_{suffix}"] = F.expr(
                f"coalesce({lookup}, {default.format(feature=name)})"
            )
        return df.withColumns(columns) if columns else df

    def _replace_categories(
        self, df: DataFrame, columns: Sequence[str], suffix: str
    ) -> DataFrame:
        categories = self.features.categories
        return df.selectExpr(
            *(
                (
                    f"{name}_{suffix} AS {name}"
                    if name in categories
                    else quote_identifier(name)
                )
                for name in columns
            )
        )


def fit_vocabulary(
    visits: DataFrame, weight: str = "1", features: Features = STANDARD_FEATURES
) -> DataFrame:
    """Index each feature's distinct non-null values from 0 in code point order, and count the visits per value."""
    return (
        unpivot_categories(
            visits, *named_exprs(weight=weight), categories=features.categories
        )
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(*named_exprs(n_visits="sum(weight)"))
        .selectExpr(
            "feature",
            "category",
            "row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS category_code",
            "n_visits",
        )
    )


def with_scoring_age(uploads: DataFrame) -> DataFrame:
    """Parse age_text into the age used for scoring (0 if unparseable), and add age_defaulted and is_neonate."""
    require_columns(uploads, SCORING_INPUTS, "The upload")
    return (
        uploads.withColumn("age", parse_age("string(age_text)"))
        .withColumns(
            {"age_defaulted": F.isnull("age"), "age": F.expr("coalesce(age, 0D)")}
        )
        .withColumn("is_neonate", is_neonate("age"))
    )


def with_form_age(forms: DataFrame) -> DataFrame:
    """Add age and is_neonate to intake forms, both null unless the three age fields are valid (is_valid)."""
    forms_with_age = forms.withColumn(
        "age", age_from_parts("age_years", "age_months", "age_days")
    )
    return forms_with_age.withColumns(
        {"is_valid": F.isnotnull("age"), "is_neonate": is_neonate("age")}
    )


def find_unknown_categories(uploads: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return out-of-vocabulary values in the uploads, including null, with counts and first and last seen times."""
    keys = ["feature", "category"]
    return (
        unpivot_categories(uploads, "upload_id", "uploaded_at")
        .groupBy(*keys)
        .agg(
            *named_exprs(
                n_rows="count(*)",
                n_uploads="count(DISTINCT upload_id)",
                first_seen_at="min(uploaded_at)",
                last_seen_at="max(uploaded_at)",
            )
        )
        .join(vocabulary.entries, keys, "left_anti")
    )


def diff_vocabulary(visits: DataFrame, stored_vocabulary: Vocabulary) -> DataFrame:
    """Compare the stored category codes with those that retraining on these visits would produce."""
    old_codes = stored_vocabulary.entries.withColumnRenamed("category_code", "old_code")
    new_codes = fit_vocabulary(visits).withColumnRenamed("category_code", "new_code")
    return old_codes.join(new_codes, ["feature", "category"], "full").selectExpr(
        "feature",
        "category",
        "old_code",
        "new_code",
        """CASE WHEN old_code IS NULL THEN 'added' WHEN new_code IS NULL THEN 'removed'
            WHEN old_code != new_code THEN 'moved' ELSE 'same' END AS change_kind""",
        "coalesce(n_visits, 0) AS n_visits",
    )
