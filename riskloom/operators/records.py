"""Joins and deduplication that handle duplicate, null and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from riskloom.functions import sql
from riskloom.operators.skew import build_hot_key_condition, get_shuffle_partitions

# Maximum number of 64-bit words in a Bloom filter. This bounds the broadcast size for any number of keys.
BLOOM_FILTER_WORDS = 1 << 22


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    reverse: bool = False,
) -> DataFrame:
    """Return the last row per key by ``order_cols``, or the first if ``reverse`` is set. Nulls sort first.

    Rows are partially aggregated before the shuffle, so hot keys do not cause skew.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    agg_func = "min_by" if reverse else "max_by"
    agg_cols = sql.named_columns(
        _latest=f"{agg_func}(struct({sql.listed(value_cols)}), struct({sql.listed(order_cols)}))"
    )
    columns = [
        (
            sql.quote_identifier(name)
            if name in key_cols
            else f"_latest.{sql.quote_identifier(name)}"
        )
        for name in df.columns
    ]
    return (
        df.groupBy(*sql.quote_identifiers(key_cols)).agg(*agg_cols).selectExpr(*columns)
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting hot keys to spread them across tasks.

    Adaptive query execution cannot split a skewed join whose other side is an aggregate on the same key,
    which is nearly always the case here. Rows with hot keys, including null, are therefore salted by source
    partition ID, and the matching lookup rows are replicated for every salt. The key column is scanned twice.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    is_hot_key = build_hot_key_condition(df, key)
    if is_hot_key is None:
        return df.join(lookup_df, key, how)
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.selectExpr(
        "*", f"if({is_hot_key}, spark_partition_id() % {num_salts}, 0) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, if({is_hot_key}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key may be in ``keys_df``, using a Bloom filter to avoid shuffling ``df``.

    The false positive rate is below 1% for up to 20 million keys.
    """
    key_hash = f"xxhash64({sql.quote_identifier(key)})"
    word_index = f"pmod({key_hash}, {BLOOM_FILTER_WORDS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (32, 38, 44)
    )
    bloom_df = keys_df.groupBy(*sql.named_columns(_word=word_index)).agg(
        *sql.named_columns(_bits=f"bit_or({bit_mask})")
    )
    return df.join(
        broadcast(bloom_df),
        expr(f"{word_index} = _word AND ~_bits & ({bit_mask}) = 0"),
        "left_semi",
    )


def prune_history(history_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter the history to rows that may share a key with the batch, without shuffling the history.

    The batch's key range is pushed down to the scan, which skips files outside that range.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return bloom_filter_by_keys(
        history_df.filter(col(key).between(min_key, max_key)), batch_df, key
    )


def filter_new_keys(df: DataFrame, history_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is non-null and absent from ``history_df``. Expects one row per key in ``df``."""
    existing_keys_df = prune_history(history_df.select(key), df, key).distinct()
    return df.filter(col(key).isNotNull()).join(existing_keys_df, key, "left_anti")


def deduplicate_new_records(
    df: DataFrame, history_df: DataFrame, key: str
) -> DataFrame:
    """Deduplicate redelivered records by key, and drop those whose key is null or already in ``history_df``."""
    return filter_new_keys(df.dropDuplicates([key]), history_df, key)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two aggregates on their grouping columns, treating null keys as equal."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    join_condition = " AND ".join(
        f"{sql.quote_identifier(name)} <=> {sql.quote_identifier(alias)}"
        for name, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), expr(join_condition), how
    ).drop(*right_aliases.values())
