"""Intermediate tables on shared storage, and connected components."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.settings import shared_folder


def release_memory() -> None:
    """Gives memory that is no longer used back to the system.  Workers stay
    alive between tasks, and would otherwise keep what their largest one took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in smaller pieces, to hold fewer texts as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    release_memory()


def written(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """The rows written to a new shared folder and read from there: later steps
    neither repeat the work nor depend on the executors that did it."""
    folder = shared_folder(df.sparkSession, purpose)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_few(df: DataFrame, most: int) -> DataFrame:
    """Marks a table for broadcast if it has at most ``most`` rows; a larger
    one is joined by a shuffle.  Meant for tables that are cheap to count."""
    return F.broadcast(df) if df.count() <= most else df


# Numbers per row in which tasks return their sums.
BLOCK = 32_768


def summed(rows: DataFrame, size: int, add: Callable[[pa.RecordBatch, np.ndarray], None], tasks: int) -> np.ndarray:
    """An array of ``size`` sums, to which ``add`` adds a batch of rows.  At most
    ``tasks`` tasks return a whole array each, and Spark adds those up in blocks."""
    schema = "block int, sums binary"

    def blocks(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array(list(sums), pa.int32()), pa.array([v.astype(np.float32).tobytes() for v in sums.values()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["block", "sums"])

    def add_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in in_slices(batches):
            if batch.num_rows:
                add(batch, sums)
        yield blocks({i: v for i, v in enumerate(sums.reshape(-1, BLOCK)) if v.any()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column("block").to_pylist(), batch.column("sums").to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(part, np.float32).astype(np.float64)
        yield blocks(sums)

    parts = rows.coalesce(tasks).mapInArrow(add_all, schema)
    total = np.zeros(size)
    for row in parts.repartition("block").mapInArrow(merge, schema).toArrow().to_pylist():
        total.reshape(-1, BLOCK)[row["block"]] = np.frombuffer(row["sums"], np.float32)
    return total


def _large_star(edges: DataFrame) -> DataFrame:
    """Joins each node's larger neighbours to its smallest one."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Joins each node and its smaller neighbours to the smallest one."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    rest = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return rest.union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; a component is named by
    its smallest node.

    Alternates the two star steps, which needs a logarithmic number of rounds,
    until the edges are stars around the smallest nodes.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.col(a).alias("a"), F.col(b).alias("b"))
    last = None
    while True:
        edges = written(_small_star(_large_star(edges)).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
