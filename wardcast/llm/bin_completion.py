"""Bin packing by bin completion (Korf, 2003). It runs on a length histogram, so cost is independent of corpus size.

Best-fit decreasing provides the initial incumbent. Branch and bound then fills one bin at a time around the largest
remaining item, trying only undominated fillings in order of increasing waste. A branch is pruned once its current and
unavoidable future waste rule out beating the incumbent. Each filling is tried for as many bins as the counts allow,
then for a single bin. Depth-first search never backtracks as far as its earliest choices in practice, so it is
restarted several times with different item orderings.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count, islice

import numpy as np

MAX_STEPS = 20_000

# The contents of one bin, as (length, copies) pairs.
type Filling = tuple[tuple[int, int], ...]
# A filling and the number of bins that use it.
type Run = tuple[Filling, int]


@dataclass(frozen=True)
class PackingResult:
    """Runs of identical bins and a lower bound on the bin count. The packing is optimal if it meets the bound."""

    runs: list[Run]
    lower_bound: int

    @property
    def n_bins(self) -> int:
        return count_bins(self.runs)


def pack_lengths(
    counts: Mapping[int, int], capacity: int, max_steps: int | None = MAX_STEPS
) -> PackingResult:
    """Pack items given as a length-to-count mapping, returning the best packing found within `max_steps` fillings.

    If `max_steps` is None, search until the packing is proven optimal, which can take exponential time.
    """
    max_steps = np.inf if max_steps is None else max_steps
    if not all(length is not None and 1 <= length <= capacity for length in counts):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    incumbent = best_fit_decreasing(counts, capacity)
    for attempt in count():
        n_steps = min(max_steps, (2 + attempt // 8) * len(incumbent) + 100)
        packing = _BinCompletionSearch(counts, capacity, n_steps, attempt).improve(
            incumbent
        )
        incumbent = packing.runs
        max_steps = max_steps - n_steps
        if packing.n_bins == packing.lower_bound or max_steps <= 0:
            return packing


def count_bins(runs: list[Run]) -> int:
    return sum(n_bins for _, n_bins in runs)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Place each item, longest first, in the fullest bin it fits. Identical bins are filled in bulk."""
    open_bins: list[tuple[int, Filling, int]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit_index = bisect_left(open_bins, (length,))
            fits_open_bin = best_fit_index < len(open_bins)
            free_space, filling, n_bins = (
                open_bins.pop(best_fit_index)
                if fits_open_bin
                else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            n_filled = min(n_bins, remaining // copies)
            remaining -= n_filled * copies
            insort(
                open_bins,
                (free_space - copies * length, (*filling, (length, copies)), n_filled),
            )
            if fits_open_bin and n_filled < n_bins:
                insort(open_bins, (free_space, filling, n_bins - n_filled))
    return [(filling, n_bins) for _, filling, n_bins in open_bins]


class _BinCompletionSearch:
    """Depth-first branch and bound. Sets of lengths or sums are integer bitsets, where bit n represents n."""

    def __init__(
        self, counts: Mapping[int, int], capacity: int, max_steps: int, attempt: int
    ):
        self.capacity = capacity
        self.steps_left = max_steps
        self.left = np.zeros(capacity + 1, np.int64)
        self.left[list(counts)] = list(counts.values())
        self.lengths = np.arange(capacity + 1)
        # Completions prefer long items, saving short ones for the final gaps. Odd-numbered attempts instead prefer
        # the lengths with the most remaining tokens, and later attempts add random noise.
        self.prefers_bulk = attempt % 2
        self.merit = self.lengths * np.random.default_rng(attempt).lognormal(
            0, 0.5 * (attempt > 1), capacity + 1
        )

    def improve(self, incumbent: list[Run]) -> PackingResult:
        lower_bound = self._bins_needed()
        upper_bound = count_bins(incumbent)
        path, n_used = [], 0
        branches = [self._branches(upper_bound - 1)]
        while branches and upper_bound > lower_bound and self.steps_left > 0:
            run = next(branches[-1], None)
            if run is None:
                branches.pop()
            else:
                path.append(run)
                n_used += self._take(*run)
                if n_used + self._bins_needed() < upper_bound:
                    if self.left.any():
                        branches.append(self._branches(upper_bound - 1 - n_used))
                        continue
                    incumbent, upper_bound = list(path), n_used
            if path:
                filling, n_bins = path.pop()
                n_used += self._take(filling, -n_bins)
        # A search that finishes within its step budget has proven the incumbent optimal.
        return PackingResult(
            incumbent, upper_bound if self.steps_left > 0 else lower_bound
        )

    def _take(self, filling: Filling, n_bins: int) -> int:
        for length, copies in filling:
            self.left[length] -= copies * n_bins
        return n_bins

    def _bins_needed(self) -> int:
        """Return a lower bound on the bins still needed, counting unfillable gaps beside items over half a bin as waste."""
        gaps = self.lengths[: (self.capacity + 1) // 2]
        waste = np.cumsum(
            gaps * (self.left[self.capacity - gaps] - self.left[gaps])
        ).max()
        return -(-int(self.left @ self.lengths + waste) // self.capacity)

    def _branches(self, max_bins: int) -> Iterator[Run]:
        """Yield the runs to try next. Fillings are paged in doubling sizes so suspended branches use little memory."""
        max_waste = max_bins * self.capacity - int(self.left @ self.lengths)
        offset, page_size = 0, 1
        while True:
            page = list(islice(self._fillings(max_waste), offset, offset + page_size))
            for filling in page:
                max_repeats = min(
                    int(self.left[length]) // copies for length, copies in filling
                )
                yield filling, max_repeats
                if max_repeats > 1:
                    yield filling, 1
            if len(page) < page_size:
                return
            offset = offset + page_size
            page_size = 2 * page_size

    def _fillings(self, max_waste: int) -> Iterator[Filling]:
        """Yield undominated fillings that contain the largest item, ordered by waste and then by item preference."""
        remaining_lengths = np.flatnonzero(self.left)
        largest = int(remaining_lengths[-1])
        free_space = self.capacity - largest
        candidates = remaining_lengths[remaining_lengths <= free_space]
        candidates = candidates[
            np.argsort(
                -self.merit[candidates] * self.left[candidates] ** self.prefers_bulk,
                kind="stable",
            )
        ]
        length_counts = list(
            zip(
                candidates.tolist(),
                (self.left[candidates] - (candidates == largest)).tolist(),
            )
        )
        subset_sums = [1]
        for length, n in length_counts:
            subset_sums.append(
                _extend_subset_sums(
                    subset_sums[-1], length, min(n, free_space // length)
                )
                & (2 << free_space) - 1
            )
        available = dict(length_counts)
        available_mask = sum(1 << length for length, n in length_counts if n)
        for waste in range(min(max_waste, free_space) + 1):
            for completion in _subsets_with_sum(
                length_counts, subset_sums, len(length_counts), free_space - waste
            ):
                self.steps_left -= 1
                if self.steps_left <= 0:
                    return
                unused_mask = available_mask - sum(
                    1 << length for length, n in completion if n == available[length]
                )
                if not _is_dominated(completion, waste, unused_mask):
                    other_items = dict(completion)
                    yield (
                        (largest, other_items.pop(largest, 0) + 1),
                        *other_items.items(),
                    )
                if completion == ((free_space, 1),):
                    # A single item that fills the bin exactly dominates every other completion.
                    return


def _extend_subset_sums(subset_sums: int, length: int, copies: int) -> int:
    """Extend a subset-sum bitset with up to `copies` items of the given length."""
    step = 1
    while copies:
        step = min(step, copies)
        subset_sums |= subset_sums << step * length
        copies, step = copies - step, 2 * step
    return subset_sums


def _subsets_with_sum(
    length_counts: list[tuple[int, int]],
    subset_sums: list[int],
    n_lengths: int,
    target: int,
) -> Iterator[Filling]:
    """Yield the multisets of the first `n_lengths` lengths that sum to `target`.

    subset_sums[i] is the bitset of sums reachable with the first i lengths.
    """
    if not target:
        yield ()
    elif subset_sums[n_lengths] >> target & 1:
        start = (
            bisect_left(
                subset_sums,
                1,
                hi=n_lengths,
                key=lambda reachable: reachable >> target & 1,
            )
            - 1
        )
        for index in range(start, n_lengths):
            length, n = length_counts[index]
            for copies in range(1, min(n, target // length) + 1):
                for prefix in _subsets_with_sum(
                    length_counts, subset_sums, index, target - copies * length
                ):
                    yield (*prefix, (length, copies))


def _is_dominated(completion: Filling, waste: int, unused_mask: int) -> bool:
    """Check whether an unused item can be added, or can replace a shorter item or several of no greater total length."""
    single_sums = multi_sums = 0
    for length, copies in completion:
        multi_sums = _extend_subset_sums(
            multi_sums, length, copies
        ) | _extend_subset_sums(single_sums << length, length, copies - 1)
        if copies > 1:
            multi_sums |= _extend_subset_sums(1 << 2 * length, length, copies - 2)
        single_sums |= 1 << length
    dominating_mask = _extend_subset_sums(multi_sums, 1, waste)
    if waste:
        dominating_mask |= _extend_subset_sums((single_sums | 1) << 1, 1, waste - 1)
    return bool(dominating_mask & unused_mask)
