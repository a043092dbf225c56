"""Locality-sensitive hashing for edit distance, using the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a random walk emits the symbol at its pointer, and a random bit derived from the step and that symbol
decides whether the pointer advances. Walks over two strings stay aligned while the strings match and tend to realign
after an edit. A small edit distance therefore gives a small Hamming distance between the embeddings, and a few sampled
positions of an embedding form a hash key.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

# Symbols are odd 32-bit integers. Strings are padded with 0, which never advances the pointer.
PADDING = 0
TABLES_PER_WALK = 8
POSITIONS_PER_KEY = 3
MAX_WALKS = 512

_WALKS_PER_ROUND = 8
_NUM_TRIALS = 1000
_SYMBOL_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class WalkHashes:
    """A family of CGK hash functions.

    `coins` holds the random values that drive the pointers, indexed by (step, walk). `places` holds the sampled
    positions and `multipliers` their hash coefficients, both indexed by (walk, table, key position).
    """

    size: int
    coins: np.ndarray
    places: np.ndarray
    multipliers: np.ndarray

    @classmethod
    @cache
    def for_recall(
        cls, size: int, n_edits: int, recall: float, seed: int
    ) -> "WalkHashes":
        """Build hash functions for strings of `size` symbols, with enough walks to reach the target recall.

        Recall is estimated empirically, on random strings and copies of them with `n_edits` random edits.
        """
        rng = np.random.default_rng([seed, size])
        # A walk averages two steps per symbol. Each key samples one position from each equal segment of the walk.
        n_steps = 2 * size
        shape = (MAX_WALKS, TABLES_PER_WALK, POSITIONS_PER_KEY)
        positions = (
            (np.arange(POSITIONS_PER_KEY) + rng.random(shape))
            * n_steps
            / POSITIONS_PER_KEY
        ).astype(np.int64)
        hashes = cls(
            size,
            _random_odd_integers(rng, (n_steps, MAX_WALKS)),
            positions,
            rng.integers(0, 1 << 64, shape, np.uint64) | 1,
        )
        originals = _random_odd_integers(rng, (_NUM_TRIALS, size))
        edited = _apply_random_edits(originals, n_edits, rng)
        n_walks = 0
        while len(originals) > (1 - recall) * _NUM_TRIALS or not n_walks:
            if n_walks == MAX_WALKS:
                raise ValueError(
                    f"A recall of {recall} is out of reach for {n_edits} edits in {size} words"
                )
            round_hashes = hashes._walks(n_walks, n_walks + _WALKS_PER_ROUND)
            missed = (round_hashes.keys(originals) != round_hashes.keys(edited)).all(
                axis=1
            )
            originals = originals[missed]
            edited = edited[missed]
            n_walks = n_walks + _WALKS_PER_ROUND
        return hashes._walks(0, n_walks)

    @property
    def strings_at_once(self) -> int:
        """The number of strings to hash per batch to keep memory bounded."""
        return _SYMBOL_BATCH_SIZE // max(self.coins.size, self.places.size)

    def embed(self, strings: np.ndarray) -> np.ndarray:
        """Return the embeddings, indexed by (step, walk, string). Each input row is a string of `size` symbols."""
        symbols = np.pad(strings, ((0, 0), (0, 1)), constant_values=PADDING).ravel()
        pointers = np.tile(
            np.arange(len(strings)) * (self.size + 1), (self.coins.shape[1], 1)
        )
        embeddings = np.empty((len(self.coins), *pointers.shape), np.uint32)
        for step_coins, step_symbols in zip(self.coins[:, :, None], embeddings):
            symbols.take(pointers, out=step_symbols, mode="clip")
            pointers += step_symbols * step_coins >> 31
        return embeddings

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """Return each string's hash key for every table. Keys from different tables do not collide."""
        sampled = self.embed(strings)[
            self.places, np.arange(len(self.places))[:, None, None]
        ]
        return (
            ((sampled + 1) * self.multipliers[..., None])
            .sum(axis=2)
            .reshape(-1, len(strings))
            .T
        )

    def _walks(self, start: int, end: int) -> "WalkHashes":
        return WalkHashes(
            self.size,
            self.coins[:, start:end],
            self.places[start:end],
            self.multipliers[start:end],
        )


def find_closest_passage(
    pattern: list[int], text: list[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edit distance, start, end) of the substring closest to the pattern, or None if it exceeds `max_edits`."""
    distance, end = _find_best_match_end(pattern, text)
    if distance > max_edits:
        return None
    return distance, end - _find_best_match_end(pattern[::-1], text[:end][::-1])[1], end


def _find_best_match_end(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance and its earliest end offset, using the bit-vector algorithm (Myers, 1999)."""
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _random_odd_integers(
    rng: np.random.Generator, shape: tuple[int, ...]
) -> np.ndarray:
    return rng.integers(0, 1 << 32, shape, np.uint32) | 1


def _apply_random_edits(
    strings: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return copies with random deletions, substitutions and insertions, truncated or padded to the original size."""
    n_strings, size = strings.shape
    edited = np.hstack([strings, _random_odd_integers(rng, (n_strings, n_edits))])
    columns = np.arange(size + n_edits)
    for _ in range(n_edits):
        position = rng.integers(0, size, (n_strings, 1))
        shift = rng.integers(-1, 2, (n_strings, 1))
        edited = np.take_along_axis(
            edited,
            (columns + shift * (columns >= position)).clip(0, columns[-1]),
            axis=1,
        )
        edited = np.where(
            (columns == position) & (shift < 1),
            _random_odd_integers(rng, edited.shape),
            edited,
        )
    return edited[:, :size]
