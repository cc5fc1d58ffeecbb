"""Near-duplicate vectors: all pairs whose cosine reaches a limit, exactly.

Vectors are turned to their principal axes, where the first few components
tell most vectors apart.  They are tiled along these axes; tiles too far apart
are never compared.  Within a pair of tiles the products of the leading
components come first, and a comparison stops once the norms of what remains
cannot lift any cosine to the limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.tables import connected_components, written

LIMIT = 0.9
TILE = 4096
MOST_TILES = 1024
SAMPLED_VECTORS = 4000
LEADING = 8
ROUNDING = 1e-9
SINGLE_ROUNDING = 1e-4


def unit_rows(column: pa.ChunkedArray | pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows of length one; shorter vectors end in zeros."""
    rows = np.zeros((len(column), dimensions))
    for i, vector in enumerate(column):
        values = vector.values.to_numpy(zero_copy_only=False)
        rows[i, : len(values)] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(units: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, the most telling one first."""
    return np.linalg.eigh(units.T @ units)[1][:, ::-1]


def split_points(turned: np.ndarray, tiles: int) -> list[tuple[int, float]]:
    """Median cuts that halve the sample again and again, each along its widest
    leading axis; node k's halves are nodes 2k+1 and 2k+2."""
    parts, cuts = [turned[:, :LEADING]], []
    while len(cuts) < tiles - 1:
        part = parts[len(cuts)]
        axis = int(np.argmax(part.std(axis=0))) if len(part) else 0
        at = float(np.median(part[:, axis])) if len(part) else 0.0
        cuts.append((axis, at))
        parts += [part[part[:, axis] <= at], part[part[:, axis] > at]]
    return cuts


def tile_of(turned: np.ndarray, cuts: list[tuple[int, float]]) -> np.ndarray:
    node = np.zeros(len(turned), np.int64)
    if cuts:
        axes, points = np.array([a for a, _ in cuts]), np.array([p for _, p in cuts])
        while (inner := np.flatnonzero(node < len(cuts))).size:
            k = node[inner]
            node[inner] = 2 * k + 1 + (turned[inner, axes[k]] > points[k])
    return node


def with_rest(units: np.ndarray) -> np.ndarray:
    """The leading components, and as the last one the norm of all others:
    products of such rows are at least the products of whole vectors."""
    leading = max(LEADING, 3 * units.shape[1] // 8)
    rest = np.linalg.norm(units[:, leading:], axis=1, keepdims=True)
    return np.hstack([units[:, :leading], rest]).astype(np.float32)


def linked(a: np.ndarray, b: np.ndarray, most_a: np.ndarray, most_b: np.ndarray, limit: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (on principal axes) have a cosine of at
    least ``limit``; ``most_a`` and ``most_b`` are their leading parts.  Only
    pairs that can still reach the limit are multiplied out."""
    found = most_a @ most_b.T >= limit - SINGLE_ROUNDING
    rows, columns = np.nonzero(found)
    if 8 * len(rows) > found.size:
        products = (a @ b.T)[rows, columns]
    else:
        products = np.concatenate(
            [np.einsum("ij,ij->i", a[rows[k : k + 65536]], b[columns[k : k + 65536]]) for k in range(0, len(rows), 65536)]
            or [np.zeros(0)]
        )
    found[rows, columns] = np.round(products, 12) >= limit
    return found


def compare_tiles(table: pa.Table, dimensions: int, axes: np.ndarray, limit: float) -> pa.Table:
    """Rows (node, other, links): how many vectors a node links with here, and
    links enough to connect all that are connected."""
    nodes = table.column("node").to_numpy()
    copies = table.column("copies").to_numpy()
    left = table.column("is_left").to_numpy(zero_copy_only=False).astype(bool)
    units = unit_rows(table.column("embedding"), dimensions) @ axes
    most = with_rest(units)
    one = np.flatnonzero(left)
    two = np.flatnonzero(~left) if not left.all() else one
    units_two, most_two = units[two], most[two]
    links, label, edges = np.zeros(len(nodes), np.int64), np.arange(len(nodes)), []
    for start in range(0, len(one), 256):
        chunk = one[start : start + 256]
        found = linked(units[chunk], units_two, most[chunk], most_two, limit)
        if two is one:
            found[np.arange(len(chunk)), start + np.arange(len(chunk))] = False
        else:
            links[two] += copies[chunk] @ found
        links[chunk] += found @ copies[two]
        for row in np.flatnonzero(found.any(axis=1)):
            partners = two[found[row]]
            apart, first = np.unique(label[partners], return_index=True)
            own = label[chunk[row]]
            if (apart != own).any():
                edges += [(nodes[chunk[row]], nodes[partners[f]]) for a, f in zip(apart, first) if a != own]
                label[np.isin(label, apart)] = own
    some = np.flatnonzero(links)
    node = np.concatenate((nodes[some], np.array([a for a, _ in edges], np.int64)))
    other = pa.array([None] * len(some) + [int(b) for _, b in edges], pa.int64())
    count = np.concatenate((links[some], np.zeros(len(edges), np.int64)))
    return pa.table({"node": node, "other": other, "links": count})


def link_vectors(vectors: DataFrame, limit: float = LIMIT, tile: int = TILE) -> DataFrame:
    """Links all pairs of vectors with a cosine of at least ``limit``.

    ``vectors`` has vec_id and embedding, an array of numbers.  Returns per
    row: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id that links lead to, its own included) and kept (vec_id =
    component_id).  Vectors that are null, empty or zero, or hold null or
    non-finite values, link with nothing.  Shorter vectors compare as if they
    ended in zeros.  Equal vectors and repeated rows are compared once and
    counted as often as they occur.  Other columns are left out.
    """
    usable = F.expr(
        "coalesce(forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x != 0), false)"
    )
    rows = vectors.select("vec_id", F.when(usable, F.xxhash64("embedding")).alias("node"), "embedding")
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct = written(distinct, "vectors")
    total, dimensions = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    share = min(1.0, SAMPLED_VECTORS / max(total, 1))
    sample = distinct.select("embedding").sample(share, seed=1).toArrow().column("embedding")
    dimensions = dimensions or 1
    units = unit_rows(sample, dimensions)
    axes = principal_axes(units)
    cuts = split_points(units @ axes, min(MOST_TILES, max(1, round(total / tile))))

    def place(batches):
        for batch in batches:
            turned = unit_rows(batch.column("embedding"), dimensions) @ axes
            leading = pa.array(list(turned[:, :LEADING]), pa.list_(pa.float64()))
            names = [*batch.schema.names, "tile", "leading"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tile_of(turned, cuts)), leading], names)

    kind = distinct.schema["embedding"].dataType.simpleString()
    schema = f"node long, embedding {kind}, copies long, tile long, leading array<double>"
    placed = distinct.select("node", "embedding", "copies").mapInArrow(place, schema)
    placed = written(placed, "vectors")

    # The box around each tile's leading components; the number of tiles, and
    # with it what the driver holds, is limited.
    corner = [f(F.col("leading")[k]).alias(f"{f.__name__}{k}") for f in (F.min, F.max) for k in range(min(LEADING, dimensions))]
    boxes = placed.groupBy("tile").agg(F.count("*").alias("n"), *corner).orderBy("tile").collect()
    bounds = np.array([r[2:] for r in boxes]).reshape(len(boxes), 2, min(LEADING, dimensions))
    pairs = []
    for i, r in enumerate(boxes):
        gap = np.maximum(0, np.maximum(bounds[i, 0] - bounds[i:, 1], bounds[i:, 0] - bounds[i, 1]))
        near = np.flatnonzero((gap**2).sum(axis=1) <= 2 - 2 * limit + ROUNDING)
        pairs += [(r.tile, boxes[i + j].tile, -(-r.n // tile), -(-boxes[i + j].n // tile)) for j in near.tolist()]

    # Large tiles are compared in parts of bounded size, each with each.
    spark = vectors.sparkSession
    meetings = spark.createDataFrame(pairs, "one long, two long, parts_one long, parts_two long")
    part = lambda parts: F.pmod(F.xxhash64("node"), F.col(parts))
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    vector = ["node", "embedding", "copies"]
    left = placed.join(F.broadcast(meetings), F.col("tile") == F.col("one")).select(
        *vector, "one", "two", part("parts_one").alias("part_one"), each("parts_two").alias("part_two"), F.lit(True).alias("is_left")
    )
    right = placed.join(F.broadcast(meetings), F.col("tile") == F.col("two")).select(
        *vector, "one", "two", each("parts_one").alias("part_one"), part("parts_two").alias("part_two"), F.lit(False).alias("is_left")
    )
    # Within one tile each two parts meet once, and a part meets itself alone.
    left = left.where("one < two or part_one <= part_two")
    right = right.where("one < two or part_one < part_two")
    compared = (
        left.union(right)
        .groupBy("one", "two", "part_one", "part_two")
        .applyInArrow(lambda t: compare_tiles(t, dimensions, axes, limit), "node long, other long, links long")
    )
    compared = written(compared, "vectors")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(compared.where("other is not null").select("node", "other"))
    named = distinct.select("node", "copies", "first_id").join(links, "node", "left").join(components, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    linked_rows = rows.select("vec_id", "node").join(named, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return linked_rows.select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
