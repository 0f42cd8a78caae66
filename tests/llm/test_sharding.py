import random
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from riskloom.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.helpers import get_executed_plan, create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    is_native_plan,
    create_df_with_conflicts,
)

DOCUMENT_SCHEMA = "doc_id long, source string, n_chars long"


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    columns = [f"x{axis}" for axis in range(dimensions)]
    grid_df = create_df(
        spark,
        ", ".join(f"{name} int" for name in columns),
        product(range(1 << bits), repeat=dimensions),
    )
    cells = sorted(
        grid_df.select(hilbert_index(list(map(col, columns)), bits), *columns).collect()
    )
    assert [cell[0] for cell in cells] == list(range(1 << bits * dimensions))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(cells)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    base_rows = [
        (i, rng.choice(["a", "b", "c", None]), rng.choice([rng.randrange(999), None]))
        for i in range(400)
    ]
    return [
        *base_rows,
        *((i, "hot", 7) for i in range(400, 600)),
        base_rows[0],
        (None, None, None),
    ]


def test_shards_are_balanced_contiguous_hilbert_ranges(spark, as_if_large, rows):
    assigned_df = assign_shards(
        create_df_with_conflicts(spark, DOCUMENT_SCHEMA, rows), ["source", "n_chars"], 7
    )
    assignments = sorted(assigned_df.collect(), key=lambda row: (row.shard, row.slot))
    shard_sizes = Counter(row.shard for row in assignments)
    assert Counter(row.doc_id for row in assignments) == Counter(row[0] for row in rows)
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    assert [(row.shard, row.slot) for row in assignments] == [
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    ]
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(assignments)
    )
    assert is_native_plan(get_executed_plan(assigned_df))


def test_shard_weights_are_within_max_row_weight_of_mean(spark, rows):
    weights = {doc_id: n_chars or 1 for doc_id, _, n_chars in rows}
    shard_totals = Counter()
    for row in assign_shards(
        create_df(spark, DOCUMENT_SCHEMA, rows), ["source"], 5, col("n_chars")
    ).collect():
        shard_totals[row.shard] += weights[row.doc_id]
    assert all(
        abs(total - shard_totals.total() / 5) <= max(weights.values())
        for total in shard_totals.values()
    )


@pytest.mark.parametrize(
    "few", [[], [(1, None, None), (2, None, None)]], ids=["no rows", "only nulls"]
)
def test_handles_fewer_rows_than_shards(spark, few):
    assignments = assign_shards(
        create_df(spark, DOCUMENT_SCHEMA, few), ["source", "n_chars"], 40
    ).collect()
    assert (
        sorted((row.doc_id, row.shard, row.slot) for row in assignments)
        == [(1, 0, 0), (2, 20, 0)][: len(few)]
    )


def test_filter_on_either_clustering_column_skips_most_files(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (i, f"site{rng.randrange(100):02d}", int(rng.expovariate(0.001)))
        for i in range(3_200)
    ]
    write_shards(
        create_df_with_conflicts(spark, DOCUMENT_SCHEMA, rows),
        str(tmp_path / "shards"),
        ["source", "n_chars"],
        32,
    )
    footers = [
        pq.read_metadata(path) for path in (tmp_path / "shards").glob("*.parquet")
    ]
    assert [footer.num_rows for footer in footers] == [100] * 32
    assert footers[0].schema.names == [
        "doc_id",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    for column_index, value in ((1, "site37"), (2, 1_900)):
        column_stats = [
            footer.row_group(0).column(column_index).statistics for footer in footers
        ]
        assert sum(stats.min <= value <= stats.max for stats in column_stats) <= 12
