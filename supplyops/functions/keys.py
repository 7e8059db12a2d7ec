"""Natural and surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    md5,
    regexp_replace,
    upper,
    when,
    xxhash64,
)

# Replaces null parts of a surrogate key, so that (null, "a") and ("a", null) hash differently.
_NULL_PLACEHOLDER = "_null_"


def supplier_id_of(name: Column) -> Column:
    """Return "SUP-" plus the first six digits of the name's Murmur3 hash, or null for a null name.

    The name is hashed without normalisation, because the supplier master's IDs were generated that way.
    """
    digits = F.abs(F.hash(name).cast("bigint")).cast("string")
    return when(name.isNotNull(), add_prefix("SUP-", digits.substr(1, 6)))


def hospital_id_of(place: Column) -> Column:
    """Return "HOSP-" plus the first four ASCII letters of a country or state, or null for null input."""
    return add_prefix(
        "HOSP-", upper(regexp_replace(place, "[^A-Za-z]", "").substr(1, 4))
    )


def add_prefix(prefix: str, value: Column) -> Column:
    """Cast a value to string and prepend ``prefix``. Returns null for null input."""
    return concat(lit(prefix), value.cast("string"))


def surrogate_key(*parts: Column) -> Column:
    """Return the MD5 of the hyphen-joined parts, a deterministic key that needs no sequence."""
    return md5(
        concat_ws(
            "-",
            *(coalesce(part.cast("string"), lit(_NULL_PLACEHOLDER)) for part in parts)
        )
    )


def rows_digest(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum string that reflects their values and duplicates."""
    # xxhash64 skips nulls, so without the null flags, swapping a value with an adjacent null would go undetected.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(20,0)")))
