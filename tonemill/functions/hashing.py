"""Hash-based identifiers and deterministic pseudo-random values.

Every random value is a hash of a seed, a salt and the row's key, so it is stable across task retries
and does not depend on how the input is ordered or partitioned.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    md5,
    pmod,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tonemill.functions.columns import ColumnOrName

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return 64 pseudo-random bits. A single bigint key maps one-to-one, so there are no collisions."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def random_below(
    upper_bound: Column | int, seed: int, salt: str, *keys: ColumnOrName
) -> Column:
    """Return a pseudo-random integer from 0 to ``upper_bound - 1``."""
    return pmod(random_bits(seed, salt, *keys), lit(upper_bound))


def random_fraction(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a pseudo-random double in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, salt, *keys), 11) / float(2**53)


def content_digest(*columns: ColumnOrName) -> Column:
    """Return a 32-byte SHA-256 digest of the columns. Null and the empty string hash differently."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def record_id(topic_name: str) -> Column:
    """Return the UUID-formatted MD5 of topic, partition and offset, so rescoring gives the same ID."""
    digest = md5(concat_ws(":", lit(topic_name), "partition_no", "msg_offset"))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
