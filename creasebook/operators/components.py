"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of length n
takes about log2(n) iterations, and the edge count never grows. Before each iteration, components
are also contracted locally within each partition, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.operators.joins import join_lookup
from creasebook.sources.scratch import materialize


def with_connected_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the smallest node connected to each row's ``node_col`` by the two-column ``edges``."""
    roots = _compute_star_edges(edges).toDF(node_col, output_col)
    return join_lookup(df, roots, [node_col]).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _compute_star_edges(input_edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node (``high``) to its component's minimum (``low``)."""
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    while True:
        edges = edges.filter(F.col("high") != F.col("low")).distinct()
        edges = materialize(
            edges.mapInArrow(_compute_local_star_edges, edges.schema.toNullable()),
            "components",
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _compute_local_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Connect each node to the smallest node reachable through this partition's edges."""
    if not (batch_list := list(batches)):
        return
    edges = pa.concat_batches(batch_list)
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    endpoints = np.array(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch(
        {"high": nodes.take(non_roots), "low": nodes.take(root[non_roots])}
    )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = join_lookup(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()
