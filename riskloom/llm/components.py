"""Connected components of a graph stored as an edge list DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from riskloom.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Each iteration attaches a node's other smaller neighbours to its smallest one, then applies pointer jumping,
    which halves path lengths. Each iteration is materialized to truncate the lineage and to let adaptive query
    execution split the skewed joins at the root of a very large component.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    changed = not edges.isEmpty()
    while changed:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        reparented = edges.join(parents, "node").selectExpr(
            "if(root = parent, node, root) AS child",
            "parent AS node",
            "root != parent AS handed",
        )
        compressed = reparented.join(parents, "node", "left").selectExpr(
            "child AS node",
            "coalesce(parent, node) AS root",
            "handed OR parent IS NOT NULL AS moved",
        )
        next_edges = materialize(
            compressed.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
        )
        edges = next_edges.drop("moved")
        changed = not next_edges.filter("moved").isEmpty()
    return edges
