"""Hilbert curve sharding, so that a filter on any of several metadata columns can skip most files.

Each column is quantized at its own quantiles, the resulting cells are indexed along the curve, and the corpus is
split into equal-sized ranges of that order. Rows that are close on the curve are close in every column, so each
shard has a small bounding box. All row processing runs in the JVM.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    expr,
    getbit,
    greatest,
    lit,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from riskloom.llm.frames import wrap_row_in_struct, with_global_rank
from riskloom.session import run_in_parallel, materialize

MAX_DIMENSIONS = 5
MAX_INDEX_BITS = 54
MAX_CELL_BITS = 12
MAX_SHARDS = 100_000


@cache
def _build_hilbert_state_table(dimensions: int) -> list[int]:
    """Build the transition table of the Hilbert curve state machine (Hamilton, 2006).

    A state is the corner at which the curve enters a cube and the axis along which it leaves. For each state and
    sub-cube, the table stores ``position * n_states + next_state``, where ``position`` is the sub-cube's curve order.
    """
    n_corners = 1 << dimensions

    def gray_code(value: int) -> int:
        return value ^ value >> 1

    def rotate_left(bits: int, shift: int) -> int:
        return (bits << shift | bits >> dimensions - shift) % n_corners

    transitions = [0] * (n_corners * dimensions * n_corners)
    for state in range(n_corners * dimensions):
        entry, axis = divmod(state, dimensions)
        for position in range(n_corners):
            corner = entry ^ rotate_left(gray_code(position), axis + 1)
            next_entry = entry ^ rotate_left(
                gray_code(max(position - 1, 0) & ~1), axis + 1
            )
            odd_position = (position - 1) | 1
            direction = (
                (gray_code(odd_position) ^ gray_code(odd_position + 1)).bit_length() - 1
                if position
                else 0
            )
            next_state = next_entry * dimensions + (axis + direction + 1) % dimensions
            transitions[state * n_corners + corner] = (
                position * n_corners * dimensions + next_state
            )
    return transitions


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a cell whose coordinates are in the range 0 to 2^bits - 1."""
    if (
        not 1 <= len(coordinates) <= MAX_DIMENSIONS
        or not 1 <= bits * len(coordinates) <= MAX_INDEX_BITS
    ):
        raise ValueError(
            f"A curve takes 1 to {MAX_DIMENSIONS} dimensions and at most {MAX_INDEX_BITS} bits in all"
        )
    n_corners = 1 << len(coordinates)
    n_states = n_corners * len(coordinates)
    transitions = expr(
        f"array({', '.join(map(str, _build_hilbert_state_table(len(coordinates))))})"
    )

    def encode_point(point: Column) -> Column:
        def apply_transition(acc: Column, level: Column) -> Column:
            corner = sum(
                getbit(point[axis], level).cast("int") * (1 << axis)
                for axis in range(len(coordinates))
            )
            return (acc - acc % n_states) * n_corners + transitions[
                (acc % n_states * n_corners + corner).cast("int")
            ]

        return aggregate(
            sequence(lit(bits - 1), lit(0)), lit(0).cast("long"), apply_transition
        )

    # Bind the coordinates to a lambda argument so that they are evaluated once instead of at every level.
    return call_function(
        "div", transform(array(array(*coordinates)), encode_point)[0], lit(n_states)
    )


def _bisect_right(boundaries: Sequence[Column], value: Column) -> Column:
    """Count the ascending ``boundaries`` that are at most ``value`` using binary search. A null value yields 0."""
    if not boundaries:
        return lit(0)
    strides = lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(count: Column, stride: Column) -> Column:
        return when(
            try_element_at(array(*boundaries), count + stride) <= value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)


def _build_quantizer(values: DataFrame, bits: int) -> tuple[list[Column], list[int]]:
    """Return the lower bounds and ids of the non-empty cells. Values map to cells by their midrank among all rows."""
    counts = materialize(
        values.toDF("value").filter("value IS NOT NULL").groupBy("value").count()
    )
    ranked = with_global_rank(counts, ["value"], col("count"))
    cell = expr(f"int(floor((weight_before + count / 2) / weight_total * {1 << bits}))")
    lower_bounds = sorted(
        ranked.groupBy(cell.alias("cell")).agg(F.min("value")).collect(),
        key=lambda row: row.cell,
    )
    return [lit(value).cast(values.schema[0].dataType) for _, value in lower_bounds], [
        cell for cell, _ in lower_bounds
    ]


def _with_curve_index(
    docs: DataFrame, dimensions: Sequence[str | Column], bits: int, **columns: Column
) -> DataFrame:
    if bits > MAX_CELL_BITS:
        raise ValueError(f"A dimension takes at most {MAX_CELL_BITS} bits")
    axes = {
        f"axis_{n}": col(axis) if isinstance(axis, str) else axis
        for n, axis in enumerate(dimensions)
    }
    index = hilbert_index([col(name) for name in axes], bits)
    rows = wrap_row_in_struct(
        docs, doc_id=col("doc_id").cast("long"), **axes, **columns
    )
    quantizers = run_in_parallel(
        docs.sparkSession,
        *(lambda name=name: _build_quantizer(rows.select(name), bits) for name in axes),
    )
    coordinates = {
        name: lit([0, *cell_ids])[_bisect_right(boundaries, col(name))]
        for name, (boundaries, cell_ids) in zip(axes, quantizers)
    }
    return rows.withColumns(coordinates).withColumn("curve_index", index).drop(*axes)


def _split_into_shards(indexed_docs: DataFrame, n_shards: int) -> DataFrame:
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must lie within 1 to {MAX_SHARDS}")
    ranked = with_global_rank(
        materialize(indexed_docs.drop("row")), ["curve_index", "doc_id"], col("weight")
    )
    shard = expr(
        f"int(CAST(weight_before AS decimal(19, 0)) * {n_shards} div weight_total)"
    )
    return materialize(
        ranked.withColumn("shard", shard).drop(
            "weight", "weight_before", "weight_total"
        )
    )


def _clamp_weight(weight: Column | None) -> Column:
    return lit(1) if weight is None else greatest(weight.cast("long"), lit(1))


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    n_shards: int,
    weight: Column | None = None,
    bits: int = 8,
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep`` columns, ``curve_index``, ``shard`` and ``slot`` (consecutive from 0).

    Shard sizes differ by at most one row or, given a ``weight`` such as bytes, by at most one row's weight from
    the mean. A dimension can be any orderable column, with nulls first. Weights are clamped to at least 1.
    Rows within a cell are ordered by id, so a heavily skewed value spans several shards. Duplicate rows get
    distinct slots. If there are fewer rows than shards, some shards are empty.
    """
    indexed_docs = _with_curve_index(
        docs,
        dimensions,
        bits,
        weight=_clamp_weight(weight),
        kept=struct("doc_id", *keep),
    )
    sharded = _split_into_shards(indexed_docs, n_shards)
    shard_offsets = sharded.groupBy("shard").agg(F.min("rank").alias("first"))
    return sharded.join(broadcast(shard_offsets), "shard").selectExpr(
        "kept.*", "curve_index", "shard", "rank - first AS slot"
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    dimensions: Sequence[str | Column],
    n_shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> None:
    """Write the shards defined by ``assign_shards`` to a new directory, one Parquet file per shard, in curve order.

    Shard boundaries are computed from the keys alone, so the texts are shuffled only once. Rows with the same
    cell and id go to the same shard.
    """
    indexed_docs = _with_curve_index(
        docs, dimensions, bits, weight=_clamp_weight(weight)
    )
    sort_key = struct("curve_index", "doc_id")
    min_keys = (
        _split_into_shards(indexed_docs, n_shards)
        .groupBy("shard")
        .agg(F.min(sort_key))
        .orderBy("shard")
        .collect()
    )
    boundaries = [
        struct(*(lit(key[name]).cast("long").alias(name) for name in key.asDict()))
        for _, key in min_keys
    ]
    partitioned = indexed_docs.repartitionById(
        n_shards, _bisect_right(boundaries[1:], sort_key)
    )
    partitioned.sortWithinPartitions("curve_index", "doc_id").select(
        "row.*"
    ).write.parquet(output_dir)
