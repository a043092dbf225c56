"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets (`bounds`)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + size) into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def reduce_rows(
    values: np.ndarray, bounds: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row with `operation` (sum by default). Empty rows return 0."""
    non_empty = bounds[1:] > bounds[:-1]
    reduced = operation.reduceat(values, bounds[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


def to_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one Arrow list per row. Values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most `limit`. An oversized row gets its own slice."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def find(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each query key and a mask of the keys found. The index of a missing key is undefined."""
    if not len(sorted_keys):
        return np.zeros(query_keys.shape, np.int64), np.zeros(query_keys.shape, bool)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == query_keys


def find_key_ranges(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the occurrence count of each query key."""
    starts = np.searchsorted(sorted_keys, query_keys)
    return starts, np.searchsorted(sorted_keys, query_keys, "right") - starts


def hash_slots(values: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit values to slots in a table of size 2 ** bits using Fibonacci hashing."""
    slots = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    slots >>= 64 - bits
    return slots.view(np.int64)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit values, in arbitrary order, and the inverse indices.

    Values are deduplicated in a hash table. The few that are overwritten by a collision fall back to sorting.
    """
    bits = max(len(values).bit_length() - 1, 1)
    slots = hash_slots(values, bits)
    table = np.zeros(1 << bits, values.dtype)
    table[slots] = values
    overflow_indices = np.flatnonzero((table.take(slots) != values) | (values == 0))
    inverse = (np.cumsum(table != 0, dtype=np.int32) - 1).take(slots).astype(np.int64)
    overflow_values, overflow_inverse = np.unique(
        values[overflow_indices], return_inverse=True
    )
    table_values = table[table != 0]
    inverse[overflow_indices] = len(table_values) + overflow_inverse
    return np.concatenate([table_values, overflow_values]), inverse


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using the SplitMix64 constants."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Processes are reused across jobs and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
