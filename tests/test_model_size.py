from unittest.mock import patch

import pytest

from riskloom.models.registry import ModelTables
from riskloom.models.version import MAX_NODES


def test_rejects_oversized_version_before_collecting_trees(spark, tiny_dir):
    tables = ModelTables.read(spark, tiny_dir)
    oversized_trees_df = tables.trees.selectExpr(
        "version_name", "tree_no", f"array_repeat(nodes[0], {MAX_NODES // 10}) AS nodes"
    )
    with patch.object(
        type(oversized_trees_df), "toArrow"
    ) as mock_to_arrow, pytest.raises(ValueError, match="'v3' has more than"):
        ModelTables(tables.versions, oversized_trees_df).load("v3")
    mock_to_arrow.assert_not_called()
