"""Near-duplicate embeddings by tiled comparison along principal components.

Vectors are cut into tiles, and every pair of tiles is compared in one task. The
principal components come first: after the leading ones, what the others can
still add to a cosine is at most the product of the two remaining norms. Only
pairs that can reach the threshold go on to the next components, and the last
check takes the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import tables
from marketbars.llm.components import components

#: Vectors of each length that the components are fitted on.
SAMPLE = 20_000
#: Vectors in a tile, and rows compared at a time within a pair of tiles.
TILE, STRIPE = 8192, 1024
#: Principal components after which a pair may be given up.
STEPS = (16, 32)


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    x = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps very large and very small values in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Principal axes by falling variance, for each ``width`` of the unit vectors.

    A row of numbers for each width comes to the driver. Any axes give right
    results, so a sample is enough to fit them.
    """

    def fit(table: pa.Table) -> pa.Table:
        x = unit_rows(table.column("embedding").combine_chunks())
        axes = np.linalg.eigh(x.T @ x)[1][:, ::-1]
        return pa.Table.from_pydict({"width": pa.array([x.shape[1]], pa.int32()), "axes": [axes.tobytes()]})

    fitted = vectors.groupBy("width").applyInArrow(fit, "width int, axes binary").collect()
    return {row.width: np.frombuffer(row.axes).reshape(row.width, -1) for row in fitted}


def close_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays of the pairs of unit rows with a cosine of at least ``least``."""
    px, py = x @ axes, y @ axes
    rest = lambda p, k: np.sqrt(np.maximum(0, 1 - (p[:, :k] ** 2).sum(1)))
    k = min(STEPS[0], x.shape[1])
    # The remaining norm as one more component makes the product the bound itself.
    bound_x, bound_y = np.column_stack([px[:, :k], rest(px, k)]), np.column_stack([py[:, :k], rest(py, k)])
    for at in range(0, len(x), STRIPE):
        for to in range(0, len(y), STRIPE):
            i, j = np.nonzero(bound_x[at : at + STRIPE] @ bound_y[to : to + STRIPE].T >= least - 1e-9)
            i, j = i + at, j + to
            for k in STEPS[1:]:
                if k < x.shape[1]:
                    rx, ry = rest(px, k), rest(py, k)
                    can = _dots(px[:, :k], py[:, :k], i, j) + rx[i] * ry[j] >= least - 1e-9
                    i, j = i[can], j[can]
            near = _dots(x, y, i, j) >= least
            yield i[near], j[near]


def _dots(x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray, part: int = 1 << 16) -> np.ndarray:
    out = [np.einsum("nd,nd->n", x[i[a : a + part]], y[j[a : a + part]]) for a in range(0, len(i), part)]
    return np.concatenate(out) if out else np.zeros(0)


def roots(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Join the components of ``root`` (each node's smallest member) along edges."""
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        new = new[root]
        if (new == root).all():
            return root
        root = new


def similar_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links and components of ``vectors`` (vec_id, embedding) with a cosine of at least ``least``.

    Columns: ``vec_id``; ``n_links``, other rows linked directly; ``component_id``,
    the smallest vec_id that links lead to, its own included; ``kept``, whether
    that is the row's own. Vectors that are null, zero, or hold a null or a
    number that is not finite link with nothing, and vectors of different
    lengths have no cosine. Rows that repeat a vec_id share one component and the sum of
    their links; rows without a vec_id are left alone. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    sound = F.expr("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)")
    whole = rows.where(sound).withColumn("width", F.size("embedding"))
    # One row for each length, and a model gives all its vectors the same.
    sizes = whole.groupBy("width").agg(F.count("*").alias("n"))
    sized = whole.join(F.broadcast(sizes), "width")
    # Shorter tables are one tile, which needs no axes of its own.
    axes = principal_axes(sized.where((F.col("n") > TILE) & (F.rand(1) * F.col("n") < SAMPLE)))

    # Each vector goes to every pair of tiles that its own is part of.
    tiles = F.ceil(F.col("n") / TILE)
    dealt = sized.withColumn("tile", F.pmod(F.xxhash64("vec_id"), tiles)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))
    ).select("width", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"), "tile", "vec_id", "embedding")

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, one, two = (k.as_py() for k in key)
        parts = list(batches)
        ids = np.concatenate([b.column("vec_id").to_numpy() for b in parts])
        side = np.concatenate([b.column("tile").to_numpy() for b in parts])
        x = np.concatenate([unit_rows(b.column("embedding")) for b in parts])
        order = np.lexsort((ids, side != one))
        ids, side, x = ids[order], side[order], x[order]
        cut = int((side == one).sum())
        left, right, shift = (x, x, 0) if one == two else (x[:cut], x[cut:], cut)
        links, root = np.zeros(len(x), np.int64), np.arange(len(x))
        for i, j in close_pairs(left, right, axes.get(width, np.eye(width)), least):
            if one == two:
                i, j = i[i < j], j[i < j]
            j = j + shift
            links += np.bincount(i, minlength=len(x)) + np.bincount(j, minlength=len(x))
            if len(i):
                root = roots(i, j, root)
        tied = links > 0
        yield pa.RecordBatch.from_pydict({"vec_id": ids[tied], "links": links[tied], "root": ids[root[tied]]})

    found = tables.stored(
        dealt.groupBy("width", "one", "two").applyInArrow(compare, "vec_id long, links long, root long"), "vector-links"
    )
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n"))
    tied = components(found.select(F.col("root").alias("a"), F.col("vec_id").alias("b")))
    return (
        rows.select("vec_id").join(counts, "vec_id", "left").join(tied.toDF("vec_id", "root"), "vec_id", "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and components of all ``embeddings``."""
    return similar_vectors(tables.read(spark, tables_dir, "embeddings"))
