"""Skew-aware joins between fact tables and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from schoolsignal.distributed.sizes import broadcast_threshold, fits_broadcast
from schoolsignal.distributed.skew import find_skewed_groups
from schoolsignal.functions.columns import all_of
from schoolsignal.sources.scratch import materialize

# Caps the size of the broadcast hot-key table. Any key beyond the cap is joined without salting
# and accounts for at most one row in 10,000.
MAX_HOT_KEYS = 10_000


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    salt_by: str | None = None,
) -> DataFrame:
    """Join ``lookup`` onto ``facts`` without sending all rows of a hot key to one task.

    The lookup is broadcast only if it passes ``fits_broadcast``. Otherwise both sides are shuffled
    in a way that lets adaptive query execution (AQE) split skewed partitions.

    Args:
        facts: The large side. Its columns come first and keep their order.
        lookup: The side with few rows per key. It must be no larger than its source tables.
        on: The join keys, which must have the same names and types on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        null_safe: Whether null keys match each other.
        salt_by: A column of ``facts`` that varies within a key, such as a timestamp. Set it for
            raw events, where the shuffle is expensive enough to justify two small jobs up front:
            one measures the lookup to see if it can be broadcast and, if it cannot, the other
            finds the hot keys to salt by this column.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup, measure=salt_by is not None):
        return _join(facts, broadcast(lookup), keys, how, null_safe)
    if facts.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(f"The keys {keys} must have the same types on both sides")
    # AQE splits a skewed join only if both sides get a new shuffle, which a lookup just grouped
    # by the join key would skip. Using a hash as the leading join key forces both shuffles and
    # speeds up the sort.
    facts, lookup = (df.withColumn("_hash", xxhash64(*keys)) for df in (facts, lookup))
    if salt_by and not facts.isStreaming:
        facts, lookup = _salt_hot_keys(facts, lookup, keys, salt_by)
    return _join(facts, lookup, ["_hash", *keys], how, null_safe).drop("_hash")


def prune_lookup(lookup: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a lookup that is too large to broadcast down to the keys present in ``facts``.

    This costs an extra scan of the key columns. It pays off for wide fact tables, which avoid a
    shuffle if the pruned lookup can be broadcast. Null keys never match.
    """
    if (
        facts.isStreaming
        or broadcast_threshold(facts.sparkSession) < 0
        or fits_broadcast(lookup)
    ):
        return lookup
    fact_keys = facts.select(*keys).distinct()
    return materialize(
        _join(lookup, fact_keys, list(keys), "left_semi", null_safe=False)
    )


def full_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Perform a full outer join that, unlike Spark's built-in one, can split hot keys.

    Unions the ``join_lookup`` result with the unmatched lookup rows, so both sides are read twice.
    """
    unmatched = lookup.join(facts.select(key).distinct(), key, "left_anti")
    return join_lookup(facts, lookup, key).unionByName(
        unmatched, allowMissingColumns=True
    )


def _salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: list[str], salt_by: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the join hash of hot-key fact rows and replicate their lookup rows for every salt."""
    hot_keys = broadcast(_find_hot_keys(facts, keys))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            _join(df, hot_keys, keys, "left", null_safe=True)
            .withColumn("_salt", salt)
            .withColumn("_hash", col("_hash").bitwiseXOR(col("_salt")))
            .drop("_salts", "_salt")
        )

    return (
        with_salt(_with_salt_hash(facts, salt_by), pmod("_draw", num_salts)).drop(
            "_draw"
        ),
        with_salt(lookup, explode(sequence(lit(0), num_salts - 1))),
    )


def _with_salt_hash(facts: DataFrame, salt_by: str) -> DataFrame:
    """Add a pseudo-random hash that is deterministic across task retries.

    For Parquet sources, the hash includes the file row index so duplicate rows are spread too.
    """
    try:
        row_index = facts.metadataColumn("_metadata")["row_index"]
        return facts.select("*", F.hash(salt_by, row_index).alias("_draw"))
    except AnalysisException:
        return facts.select("*", F.hash(salt_by).alias("_draw"))


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hot keys and the number of salts each one needs.

    The result is materialized so that both sides of the join, and any retry, see the same counts.
    """
    max_salts = 4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        find_skewed_groups(facts, keys).orderBy(desc("tasks")).limit(MAX_HOT_KEYS)
    )
    num_salts = least("tasks", lit(max_salts)).cast("int")
    return materialize(hot_keys.select(*keys, num_salts.alias("_salts")))


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = ((col(key), col(alias)) for key, alias in right_aliases.items())
    condition = all_of(
        lhs.eqNullSafe(rhs) if null_safe else lhs == rhs for lhs, rhs in key_pairs
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
