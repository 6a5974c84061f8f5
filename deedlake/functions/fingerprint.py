"""Row hashes and dataset fingerprints, for comparing data without shuffling full rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, sha2, struct, xxhash64

from deedlake.functions.logic import column


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 128-bit row hash as a struct. Nulls compare equal to each other, as do NaNs."""
    high, low = _hashes(columns)
    return struct(high.alias("high"), low.alias("low"))


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate a multiset of rows into an order-independent checksum string."""
    sums = [F.sum(row_hash.cast("decimal(20, 0)")) for row_hash in _hashes(columns)]
    return sha2(concat_ws(" ", count("*"), *sums), 256)


def _hashes(columns: Sequence[str]) -> list[Column]:
    """Compute two independent row hashes. `xxhash64` skips nulls, so null flags are hashed as well."""
    values = [column(name) for name in columns]
    null_flags = [value.isNull() for value in values]
    return [xxhash64(lit(seed), *values, *null_flags) for seed in (1, 2)]
