"""Hash order: a seeded, reproducible shuffle that needs no random state.

Rows are ordered by the lower-case hex MD5 of ``'<seed>:<id>'``, then by ``id``. The order does
not depend on partitioning or input order, and the first hex digits of the hash give balanced,
order-preserving buckets for distributed ranking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(id_col: str | Column, seed: int = 42) -> Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))


def hash_bucket(key: Column, digits: int = 3) -> Column:
    """Order-preserving bucket of a hex hash key: its first ``digits`` hex digits as an int."""
    return F.conv(F.substring(key, 1, digits), 16, 10).cast("int")
