"""Hash-based keys and sampling that stay deterministic across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 52


def digest(value: Column | str) -> Column:
    """Return a 128-bit hash of a long key, to shuffle in place of the key itself."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the values to a deterministic number in [0, 1), for sampling seeds or training rows."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
