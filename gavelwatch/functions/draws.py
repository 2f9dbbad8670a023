"""Deterministic, hash-based pseudo-random expressions.

``rand(seed)`` depends on partitioning and can change when a task is retried. Hashing the seed, a
purpose-specific salt and the row key gives each row the same value across partitions and runs.
"""

_DOUBLE_PRECISION_BITS = 53


def random_bits(key: str, salt: str, seed: int) -> str:
    """Return a pseudo-random BIGINT; different salts give independent values for the same key."""
    return f"xxhash64({seed}, '{salt}', {key})"


def random_choice(key: str, salt: str, seed: int, num_choices: int) -> str:
    """Return a uniformly distributed integer from 1 to ``num_choices`` inclusive."""
    return f"pmod({random_bits(key, salt, seed)}, {num_choices}) + 1"


def random_fraction(key: str, salt: str, seed: int) -> str:
    """Return a uniformly distributed DOUBLE in [0, 1)."""
    bits = f"shiftrightunsigned({random_bits(key, salt, seed)}, {64 - _DOUBLE_PRECISION_BITS})"
    return f"{bits} / {2**_DOUBLE_PRECISION_BITS}"
