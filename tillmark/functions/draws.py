"""Deterministic pseudo-random values.

Each value is a hash of the row's key, so a task retried after executor loss produces the same
results, regardless of partitioning or row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1) for each key.

    Different salts give independent values. Use one per operation; otherwise a row sampled for
    its low value would also sort first in a subsequent split.
    """
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)
    return F.shiftrightunsigned(key_hash, 11) / float(1 << 53)
