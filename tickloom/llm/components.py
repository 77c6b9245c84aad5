"""Connected components of a large graph, using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from tickloom.llm.frames import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``root``), given edges ``(a, b)``.

    Roots themselves have no output row. Each iteration hooks every node onto its smallest
    lower-valued neighbour, compresses paths, and replaces edge endpoints with their roots. This
    at least halves the node count every two iterations. Joins run on materialized tables so that
    adaptive query execution can split the skewed partitions of high-degree nodes.
    """
    edges = materialize(_canonicalize_edges(edges), "edges")
    forest = None
    while forest is None or not edges.isEmpty():
        hooks = edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("root"))
        forest = _compress_paths(
            materialize(hooks if forest is None else forest.union(hooks), "forest")
        )
        edges = materialize(
            _canonicalize_edges(
                _replace_with_parents(
                    _replace_with_parents(edges, "a", forest), "b", forest
                )
            ),
            "edges",
        )
    return forest


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order endpoints so that ``a < b``, and deduplicate the edges."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _replace_with_parents(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their parents, flagging changed rows in ``moved``."""
    return (
        df.join(forest.toDF(column, "parent"), column, "left")
        .withColumns({column: coalesce("parent", column), "moved": isnotnull("parent")})
        .drop("parent")
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Repeatedly point each node at its grandparent until every node points at its root."""
    while True:
        updated = materialize(_replace_with_parents(forest, "root", forest), "forest")
        forest = updated.select("node", "root")
        if updated.filter("moved").isEmpty():
            return forest
