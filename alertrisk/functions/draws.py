"""Deterministic random values derived only from a seed and a row's keys.

Unlike ``rand()``, they are unaffected by partitioning, input order and task retries.
"""

from __future__ import annotations

import math

import numpy as np

DEFAULT_SEED = 43

# The increment of the SplitMix64 generator, and the shifts and multipliers of its finaliser.
_INCREMENT = 0x9E3779B97F4A7C15
_FINALISER = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
# CDF of the Poisson distribution with mean 1, evaluated at 0, 1, 2 and so on.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(count) for count in range(16)])


def random_key_expr(seed: int, salt: str, *keys: str) -> str:
    """Return SQL for a random 64-bit integer. Different salts give independent values."""
    return f"xxhash64('{salt}/{int(seed)}', {', '.join(keys)})"


def uniform(seed: int, salt: str, *keys: str) -> str:
    """Return SQL for a random double in [0, 1)."""
    return f"(shiftrightunsigned({random_key_expr(seed, salt, *keys)}, 11) / {2**53}D)"


def choice(seed: int, salt: str, upper_bound: str, *keys: str) -> str:
    """Return SQL for a random integer in [0, ``upper_bound``)."""
    return f"pmod({random_key_expr(seed, salt, *keys)}, {upper_bound})"


def poisson_bootstrap_counts(random_keys: np.ndarray, sample_id: int) -> np.ndarray:
    """Return each row's count in bootstrap sample ``sample_id``, given its random key (Oza and Russell, 2001)."""
    state = random_keys.view(np.uint64) + np.uint64(
        (sample_id + 1) * _INCREMENT % 2**64
    )
    for shift, multiplier in _FINALISER:
        state = (state ^ state >> shift) * np.uint64(multiplier)
    return np.searchsorted(_POISSON_CDF, state / 2.0**64)
