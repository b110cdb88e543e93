"""Hot key detection and skew-tolerant joins.

Three joins are provided for a lookup table (``index``) with one or a few rows per key:

- `lookup_join` leaves skew to adaptive query execution (AQE). It suits facts costly to recompute.
- `salted_join` salts known hot keys to distribute their rows across all tasks.
- `salted_lookup` broadcasts a small lookup table, and otherwise finds and salts the hot keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators.columns import with_computed
from tonearm.session import fits_broadcast, get_shuffle_partitions

HOT_ROWS_CONFIG_KEY = "spark.tonearm.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000
MAX_HOT_KEYS = 2_000

_SALTS_PER_TASK = 4


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent keys whose row count exceeds ``spark.tonearm.hotKeyRows``.

    The list is short enough to inline in a filter. Any key not listed is either within the
    threshold or accounts for less than 1 / `MAX_HOT_KEYS` of the rows.
    """
    return hot_keys_from_counts(df.groupBy(key).count(), key)


def hot_keys_from_counts(counts_df: DataFrame, key: str) -> list:
    """Return hot keys as `find_hot_keys` does, using a precomputed row ``count`` per key."""
    threshold = int(
        counts_df.sparkSession.conf.get(HOT_ROWS_CONFIG_KEY, str(DEFAULT_HOT_ROWS))
    )
    hot_keys_df = counts_df.filter(F.col("count") > threshold)
    return [
        row[key] for row in hot_keys_df.orderBy(F.desc("count"), key).take(MAX_HOT_KEYS)
    ]


def apply_with_skew_split(
    df: DataFrame,
    key: str,
    hot: list,
    whole: Callable[[DataFrame], DataFrame],
    sliced: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``sliced`` to rows with hot keys and ``whole`` to the rest, then union the results.

    Splitting a key across tasks takes extra shuffles, so it is only done for hot keys.
    """
    if not hot:
        return whole(df)
    in_hot_keys = F.col(key).isin([value for value in hot if value is not None])
    is_hot = F.when(F.col(key).isNull(), None in hot).otherwise(in_hot_keys)
    return whole(df.filter(~is_hot)).unionByName(sliced(df.filter(is_hot)))


def lookup_join(
    facts: DataFrame, index: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed facts to a lookup table that was aggregated on the join key.

    AQE broadcasts the lookup table if it turns out small, and otherwise splits the skewed join
    partitions. It won't split a join that shares its partitioning with an upstream or downstream
    aggregation, so the key is recomputed before and after the join to decouple the partitioning.
    """
    join_key = _as_list(on)[0]
    joined_df = facts.join(with_computed(index, join_key, F.col(join_key)), on, how)
    return with_computed(joined_df, join_key, F.col(join_key))


def salted_join(
    facts: DataFrame,
    index: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: list,
) -> DataFrame:
    """Join with hot keys salted by a hash of ``spread_by``, spreading their facts over all tasks.

    ``hot`` lists values of the first join column. Their ``index`` rows are replicated per salt.
    """
    if not hot:
        return facts.join(index, on, how)
    join_keys = _as_list(on)
    salts_per_hot_key = _SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    num_salts = F.when(F.col(join_keys[0]).isin(hot), salts_per_hot_key).otherwise(1)
    salted_df = facts.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_df = index.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def salted_lookup(
    facts: DataFrame,
    index: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    spread_by: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if ``index`` is known to be small; otherwise find and salt hot keys.

    Join keys must have the same types on both sides. Pass ``census`` to count key frequencies in
    a DataFrame that is cheaper to read than ``facts``.
    """
    if fits_broadcast(index):
        return facts.join(F.broadcast(index), on, how)
    join_keys = _as_list(on)

    def with_key_hash(df: DataFrame) -> DataFrame:
        return df.withColumn("_digest", F.xxhash64(*join_keys))

    hot_keys = find_hot_keys(
        with_key_hash(facts if census is None else census), "_digest"
    )
    if not hot_keys:
        return facts.join(index, on, how)
    return salted_join(
        with_key_hash(facts),
        with_key_hash(index),
        ["_digest", *join_keys],
        how,
        spread_by=spread_by,
        hot=hot_keys,
    ).drop("_digest")


def _as_list(on: str | list[str]) -> list[str]:
    return [on] if isinstance(on, str) else on
