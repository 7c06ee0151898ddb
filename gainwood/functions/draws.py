"""Deterministic pseudo-random numbers derived only from a seed and a key.

A row gets the same value regardless of partitioning or task retries, so its split, fold or weight
stays the same even if the job loses an executor.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from gainwood.functions.sql import literal

DEFAULT_SEED = 42

_DRAW_STEPS = 2**32
_UNIFORM_STEPS = 2**52
# Beyond this count, the Poisson(1) tail probability is below the resolution of ``uniform``.
_POISSON_MAX_COUNT = 18


def draw(key: str, seed: int = DEFAULT_SEED) -> str:
    """Hash a key to [0, 1) using the leading 32 bits of ``MD5('seed:key')``, which any engine can reproduce."""
    return f"(CAST(conv(substr({_digest(key, seed)}, 1, 8), 16, 10) AS BIGINT) / {_DRAW_STEPS}D)"


def draw_below(key: str, fraction: float, seed: int = DEFAULT_SEED) -> str:
    """Test ``draw(key) < fraction`` directly on the hex digest, which is twice as fast as decoding it."""
    cutoff = math.ceil(fraction * _DRAW_STEPS)
    return (
        "true" if cutoff >= _DRAW_STEPS else f"({_digest(key, seed)} < '{cutoff:08x}')"
    )


def draw_bucket(key: str, bounds: Sequence[float], seed: int = DEFAULT_SEED) -> str:
    """Return the key's bucket index: the number of bounds less than or equal to ``draw(key)``."""
    return (
        "("
        + " + ".join(
            f"CAST(NOT {draw_below(key, bound, seed)} AS INT)" for bound in bounds
        )
        + ")"
    )


def uniform(seed: int, *keys: str) -> str:
    """Hash keys to the open interval (0, 1). Faster and higher-resolution than ``draw``, but Spark-specific."""
    return f"((shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), 12) + 0.5D) / {_UNIFORM_STEPS}D)"


def poisson(seed: int, *keys: str) -> str:
    """Sample a Poisson(1) count: the number of times a row appears in a bootstrap sample."""
    uniform_expr = uniform(seed, *keys)
    cdf = accumulate(
        math.exp(-1) / math.factorial(k) for k in range(_POISSON_MAX_COUNT)
    )
    cases = " ".join(
        f"WHEN {uniform_expr} < {literal(bound)} THEN {k}"
        for k, bound in enumerate(cdf)
    )
    return f"CASE {cases} ELSE {_POISSON_MAX_COUNT} END"


def _digest(key: str, seed: int) -> str:
    return f"md5(concat('{seed}:', coalesce(CAST({key} AS STRING), '')))"
