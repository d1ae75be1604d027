"""Task-local CGK embedding of edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a random walk emits the symbol at its pointer, then advances or stays based on a random bit derived
from the step and the symbol. Two walks with the same randomness lose alignment at an edit, but soon realign and
stay aligned. Sequences with a small edit distance therefore agree in many coordinates, and sampling a few of those
gives a locality-sensitive hash (LSH).
"""

import functools
from collections.abc import Sequence

import numpy as np

from findling.errors import FindlingError
from findling.llm.arrays import mix64

# Symbol that a walk reads past the end of its sequence.
PADDING = 0

TABLES_PER_WALK = 8
COORDINATES_PER_TABLE = 3
MAX_WALKS = 512

_N_TRIALS = 256
_WALKS_PER_TRIAL = 8


def embed(windows: np.ndarray, walks: range) -> np.ndarray:
    """Compute the CGK embedding of each row of symbols for each walk, indexed by step, walk and row.

    Each walk runs for two steps per symbol, the expected number needed to read the whole row.
    """
    n_rows, length = windows.shape
    symbols = np.full((n_rows, 2 * length), PADDING, np.uint32)
    symbols[:, :length] = windows
    multipliers = _random_numbers(walks, 2 * length, purpose=0).astype(np.uint32).T | 1
    pointers = np.tile(np.arange(n_rows) * 2 * length, (len(walks), 1))
    embedding = np.empty((2 * length, len(walks), n_rows), np.uint32)
    for step, multiplier in enumerate(multipliers):
        symbols.take(pointers, out=embedding[step], mode="clip")
        pointers += embedding[step] * multiplier[:, None] >> 31
    return embedding


def compute_lsh_keys(windows: np.ndarray, walks: range) -> np.ndarray:
    """Compute each row's 32-bit key for every LSH table of the given walks, indexed by table and row."""
    embedding = embed(windows, walks)
    draws = _random_numbers(walks, TABLES_PER_WALK * COORDINATES_PER_TABLE, purpose=1)
    walk_indices = np.repeat(np.arange(len(walks)), TABLES_PER_WALK)
    keys = np.zeros((len(walk_indices), len(windows)), np.uint32)
    for draw in draws.reshape(-1, COORDINATES_PER_TABLE).T:
        sampled = embedding[(draw >> 32) % len(embedding), walk_indices]
        keys += (sampled + 1) * (draw.astype(np.uint32) | 1)[:, None]
    return keys


@functools.cache
def walks_for_recall(length: int, n_edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` for windows ``n_edits`` edits away from their item.

    The embedding's theoretical bounds are far too loose for sizing the tables, so recall is measured on random
    items with random substitutions, insertions and deletions. Each trial tests only the window where the copy
    starts; in a real document, adjacent windows give additional chances of a collision.
    """
    rng = np.random.default_rng([length, n_edits])
    items = rng.integers(1, 1 << 32, (_N_TRIALS, length), np.uint32)
    edited_items = np.array(
        [_apply_random_edits(item, n_edits, rng) for item in items.tolist()], np.uint32
    )
    for n_walks in range(_WALKS_PER_TRIAL, MAX_WALKS + 1, _WALKS_PER_TRIAL):
        walks = range(n_walks - _WALKS_PER_TRIAL, n_walks)
        missed = ~(
            compute_lsh_keys(items, walks) == compute_lsh_keys(edited_items, walks)
        ).any(axis=0)
        items, edited_items = items[missed], edited_items[missed]
        if len(items) <= (1 - recall) * _N_TRIALS:
            return n_walks
    raise FindlingError(
        f"{MAX_WALKS} walks do not reach a recall of {recall} at {n_edits} edits in {length} words"
    )


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the exact minimum edit distance from ``pattern`` to any substring of ``text``.

    Uses Myers' bit-vector algorithm (1999).
    """
    match_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = match_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


def _random_numbers(walks: range, count: int, purpose: int) -> np.ndarray:
    """Generate ``count`` pseudorandom numbers per walk, deterministic across machines."""
    seeds = mix64(2 * np.array(walks, np.uint64) + purpose + 1)
    return mix64(seeds[:, None] + np.arange(count, dtype=np.uint64))


def _apply_random_edits(
    item: list[int], n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a randomly edited copy of ``item``, truncated or padded with random symbols to its original length."""
    edited = list(item)
    random_symbols = rng.integers(1, 1 << 32, 2 * n_edits).tolist()
    for position in sorted(rng.permutation(len(item))[:n_edits].tolist(), reverse=True):
        symbol = random_symbols.pop()
        edited[position : position + 1] = ([symbol], [symbol, edited[position]], [])[
            symbol % 3
        ]
    return (edited + random_symbols)[: len(item)]
