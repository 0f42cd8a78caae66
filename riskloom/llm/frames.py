"""DataFrame helpers shared by the corpus operators. None of them run Python on the executors."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from riskloom.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def wrap_row_in_struct(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per document, dropping documents with no valid label or conflicting labels."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_bounds.filter("label = highest").drop("highest")


def with_group_totals(
    rows: DataFrame,
    key_cols: Sequence[str],
    salt_col: str,
    **aggregations: tuple[str, str | Column]
) -> DataFrame:
    """Add per-key aggregates to each row, each specified as ``name=("sum" | "min" | "max", column)``.

    A plain window would send a hot key to one task. Instead, keys are salted by ``salt_col`` and pre-aggregated to
    one row per salt, and only those partial aggregates are combined. ``rows`` is read twice; keys must not be null.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_col), lit(n_salts)))
    agg_funcs = {
        name: getattr(F, func_name) for name, (func_name, _) in aggregations.items()
    }
    partial_aggs = salted.groupBy(*key_cols, "_salt").agg(
        *(
            agg_funcs[name](column).alias(name)
            for name, (_, column) in aggregations.items()
        )
    )
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_funcs[name](name).over(Window.partitionBy(*key_cols))
            for name in aggregations
        }
    )
    # Without the repartition, Spark would reuse the window's partitioning and join on the unsalted key.
    return salted.join(
        final_aggs.repartition(*key_cols, "_salt"), [*key_cols, "_salt"]
    ).drop("_salt")


def with_global_rank(
    rows: DataFrame, order_cols: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Add a zero-based global ``rank``, the exclusive running sum ``weight_before``, and the overall ``weight_total``.

    Rows are range-partitioned and materialized, and each partition is summed by its own task. Only the partition
    totals, at most one per shuffle partition, are combined and broadcast.
    """
    weighted = rows.withColumn(
        "_weight", (lit(1) if weight is None else weight).cast("long")
    )
    partitioned = materialize(
        weighted.repartitionByRange(*order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    cumulative_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, 0
    )
    partition_offsets = (
        partitioned.groupBy("_range")
        .agg(count("*").alias("rows"), F.sum("_weight").alias("weight"))
        .select(
            "_range",
            (F.sum("rows").over(cumulative_window) - col("rows")).alias("rank"),
            (F.sum("weight").over(cumulative_window) - col("weight")).alias(
                "weight_before"
            ),
            F.sum("weight").over(Window.partitionBy()).alias("weight_total"),
        )
    )
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank_cols = {
        "rank": col("rank") + row_number().over(partition_window) - 1,
        "weight_before": col("weight_before")
        + F.sum("_weight").over(partition_window)
        - col("_weight"),
    }
    return (
        partitioned.join(broadcast(partition_offsets), "_range")
        .withColumns(rank_cols)
        .drop("_range", "_weight")
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each step, for jobs that materialize every step's result."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
