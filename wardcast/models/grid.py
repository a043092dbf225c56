"""The grid of candidate splits. Rows in the same cell of the grid are the same row to any tree grown on it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.expressions import named_exprs
from wardcast.schema import Features
from wardcast.session import materialize

AGE_BINS = 256


def fit_bin_edges(
    rows: DataFrame, number: str, n_bins: int = AGE_BINS
) -> tuple[float, ...]:
    """Cuts halfway between a column's distinct values if it has at most `n_bins`, and else at exact quantiles."""
    if n_bins < 2:
        raise ValueError(f"A number needs two bins or more, not {n_bins}")
    finite = rows.selectExpr(f"{number} AS value").filter("abs(value) < double('inf')")
    counts = materialize(finite.groupBy("value").agg(*named_exprs(n="count(*)")))
    values = sorted(
        value for (value,) in counts.select("value").limit(n_bins + 1).collect()
    )
    if len(values) <= n_bins:
        return tuple(
            middle if (middle := low / 2 + high / 2) < high else low
            for low, high in pairwise(values)
        )
    # Running counts are taken within bands. A logarithmic scale has few bands, however absurd the values are.
    banded = counts.selectExpr(
        "*", "floor(32 * signum(value) * log1p(abs(value))) AS band"
    )
    bands = banded.groupBy("band").agg(*named_exprs(n="sum(n)"))
    bands = bands.selectExpr(
        "band", "sum(n) OVER (ORDER BY band) - n AS before", "sum(n) OVER () AS total"
    )
    running = banded.join(F.broadcast(bands), "band").selectExpr(
        "*", "before + sum(n) OVER (PARTITION BY band ORDER BY value) AS so_far"
    )
    ends_a_bin = f"so_far < total AND so_far * {n_bins} DIV total > (so_far - n) * {n_bins} DIV total"
    return tuple(
        sorted(
            value for (value,) in running.filter(ends_a_bin).select("value").collect()
        )
    )


def with_bin_index(rows: DataFrame, number: str, cuts: Sequence[float]) -> DataFrame:
    """Add <number>_band, the count of sorted cuts below it, by a binary search that stays in generated code.

    A missing number lies above all cuts, which is where the trees send it.
    """
    band = f"{number}_band"
    n_steps = len(cuts).bit_length()
    padded = [*cuts, *[np.inf] * (2**n_steps - 1 - len(cuts))]
    rows = rows.withColumn(band, F.lit(0))
    for step in reversed(range(n_steps)):
        middles = ", ".join(
            f"double('{float(cut)}')" for cut in padded[2**step - 1 :: 2 ** (step + 1)]
        )
        rows = rows.withColumn(
            band, F.expr(f"2 * {band} + if({number} <= array({middles})[{band}], 0, 1)")
        )
    return rows


@dataclass(frozen=True)
class Grid:
    """Sorted cuts for every number, and a bin for every category code. A cell is the array of its features' bins."""

    features: Features
    number_cuts: Mapping[str, tuple[float, ...]]
    n_codes: Mapping[str, int]

    @classmethod
    def for_vocabulary(
        cls, features: Features, number_cuts: Mapping[str, tuple], entries: DataFrame
    ) -> "Grid":
        sizes = dict(entries.groupBy("feature").count().collect())
        return cls(
            features,
            number_cuts,
            {name: sizes.get(name, 1) for name in features.categories},
        )

    @cached_property
    def cuts(self) -> list[np.ndarray]:
        """The cuts of every feature. There is none below code 0: like a number, the unseen code -1 goes its way."""
        return [
            (
                np.arange(self.n_codes[name] - 1) + 0.5
                if name in self.n_codes
                else np.array(self.number_cuts[name])
            )
            for name in self.features.names
        ]

    def with_cell(self, encoded: DataFrame) -> DataFrame:
        """Add the `cell` of rows with encoded features."""
        bins = {name: f"greatest({name}, 0)" for name in self.n_codes}
        for name, cuts in self.number_cuts.items():
            encoded, bins[name] = (
                with_bin_index(encoded, name, cuts),
                f"least({name}_band, {len(cuts)})",
            )
        cell = F.expr(f"array({', '.join(bins[name] for name in self.features.names)})")
        return encoded.withColumn("cell", cell).drop(*self.features.bands)

    @cached_property
    def widths(self) -> np.ndarray:
        """The number of bins of each feature."""
        return np.array([len(cuts) + 1 for cuts in self.cuts])

    @cached_property
    def starts(self) -> np.ndarray:
        """Where each feature begins when the bins of all features are laid end to end."""
        return self.widths.cumsum() - self.widths

    def thresholds(self, feature: np.ndarray, last_left_bin: np.ndarray) -> np.ndarray:
        """Splits between bins as splits between feature values."""
        upper_ends = np.concatenate([np.append(cuts, np.inf) for cuts in self.cuts])
        return upper_ends[self.starts[feature] + last_left_bin]
