"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.tables import stored

#: A node with very many edges is dealt to this many tasks.
SALTS = 8


def _contracted(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node it sees."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = (
        both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    salted = both.withColumn("salt", F.pmod(F.hash("b"), F.lit(SALTS)))
    return (
        salted.join(least, ["a", "salt"]).where("b > a")
        .select(F.col("least").alias("a"), "b").where("a < b").distinct()
    )


def _pointed(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(least, "b").where("a > least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return moved.unionByName(least.select(F.col("least").alias("a"), "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node of ``edges``, columns ``a`` and ``b``.

    ``root`` is the smallest node of the component. Edges are rewired towards
    smaller nodes until each component is a star, which takes a number of
    passes that grows with the logarithm of its diameter. Loops and repeated
    edges change nothing; edges with a null end are left out.
    """
    edges = stored(
        edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        "edges",
    )
    state = None
    while True:
        seen = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if seen == state or not seen[0]:
            break
        state = seen
        edges = stored(_pointed(_contracted(edges)), "edges")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    )
