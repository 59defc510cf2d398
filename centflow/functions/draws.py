"""Deterministic pseudorandom values derived from a seed and each row's key columns.

``rand`` and ``uuid`` depend on partitioning, so a task retried after an executor failure could
produce different rows. These values are hash-based and independent of partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


class RowRandomGenerator:
    """Generate an independent random value per name for each row identified by ``key_columns``."""

    def __init__(self, seed: int, key_columns: Sequence[str]):
        self._seed = seed
        self._identity = key_columns

    def bits(self, name: str) -> Column:
        """Return a uniformly distributed 64-bit integer."""
        return F.xxhash64(F.lit(f"{self._seed}:{name}"), *self._identity)

    def between(self, name: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self.bits(name), F.lit(high - low + 1)) + low

    def choice(self, name: str, options: Column) -> Column:
        """Sample one element uniformly from a non-empty array."""
        return F.get(options, F.pmod(self.bits(name), F.size(options)).cast("int"))

    def uuid(self, name: str) -> Column:
        """Return a lowercase version 4 UUID."""
        high = self.bits(f"{name}:high").bitwiseAND(~0xF000).bitwiseOR(0x4000)
        low = F.shiftrightunsigned(self.bits(f"{name}:low"), 2).bitwiseOR(-(2**63))
        hex_digits = F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.hex(low)))
        groups = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
        return F.concat_ws(
            "-", *(hex_digits.substr(start, length) for start, length in groups)
        )
