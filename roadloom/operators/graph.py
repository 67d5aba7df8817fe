"""Connected components and shortest paths.

Road graphs are long chains, so propagating labels one hop per Spark job would take as many jobs as a chain has links.
Instead, links are split into partitions of bounded size and each task solves its partition in memory. Further
iterations are only needed for connections across partitions. Each iteration materializes its result.

The pandas UDFs are nested and depend only on numpy and pandas, so executors don't need this package installed.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from roadloom.operators.skew import Lookup
from roadloom.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000

_Batches = Iterator[pd.DataFrame]


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected links (``node``, ``other``) with its ``component``, a member node's ID.

    Each iteration contracts every partition-local component into a single node, until no links remain.
    """
    contractions = []
    for iteration in count():
        endpoints = least("node", "other").alias("node"), greatest(
            "node", "other"
        ).alias("other")
        links = materialize(
            links.where(col("node") != col("other")).select(*endpoints).distinct()
        )
        num_partitions = max(1, math.ceil(2 * links.count() / links_per_task))
        # Range partitioning co-locates a node's links but can still split a high-degree node.
        bidirectional = links.union(links.select("other", "node"))
        partitioned = (
            bidirectional.repartitionByRange(num_partitions, "node", "other")
            if num_partitions > 1
            else bidirectional.coalesce(1)
        )
        roots = partitioned.mapInPandas(
            _make_local_union_find(iteration), "node bigint, root bigint"
        )
        contractions.append(
            materialize(roots.groupBy("node").agg(F.min("root").alias("root")))
        )
        if num_partitions == 1:
            break
        contraction = Lookup(contractions[-1], "node")
        for _ in ("node", "other"):
            links = contraction.join(links).select(
                col("other").alias("node"), col("root").alias("other")
            )

    labels = contractions.pop().withColumnRenamed("root", "component")
    for contraction in reversed(contractions):
        joined = Lookup(labels.withColumnRenamed("node", "root"), "root").join(
            contraction, "left"
        )
        labels = materialize(
            joined.select("node", coalesce("component", "root").alias("component"))
        )
    return labels


def shortest_routes(
    links: DataFrame, sources: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Compute the shortest route from ``sources`` (``node``, ``length``, ``origin``) to every reachable node.

    ``links`` are directed from ``node`` to ``other`` with a non-negative weight ``step``. Ties on route length are
    broken by the smallest origin.

    Links are partitioned once, by connected component and, within large components, by ``region``. Most routes then
    stay in one partition, and later iterations only search partitions reached by a better route from another one.
    """
    routes = materialize(sources.select("node", "length", "origin"))
    links = materialize(links)
    num_partitions = math.ceil(links.count() / links_per_task)
    if num_partitions <= 1:
        return _extended(routes, links.withColumn("share", lit(0))).drop("found_in")

    labelled = links.join(connected_components(links, links_per_task), "node")
    partitioned = labelled.repartitionByRange(
        num_partitions, "component", "region", "node", "other"
    )
    links = materialize(
        partitioned.select("node", "other", "step", spark_partition_id().alias("share"))
    )
    node_partitions = materialize(links.select("node", "share").distinct())
    active_links = links
    while True:
        routes = _extended(routes, active_links)
        cross_partition_routes = routes.join(node_partitions, "node").where(
            col("found_in") != col("share")
        )
        active_partitions = [
            row.share
            for row in cross_partition_routes.select("share").distinct().collect()
        ]
        routes = routes.drop("found_in")
        active_links = links.where(col("share").isin(active_partitions))
        if not active_partitions:
            return routes


def _extended(routes: DataFrame, links: DataFrame) -> DataFrame:
    """Search each partition (``share``) and return the best routes; ``found_in`` records where a route improved."""
    links_with_routes = links.select("node", "other", "step", "share").join(
        routes, "node", "left"
    )
    by_partition = links_with_routes.fillna({"length": math.inf, "origin": 0}).groupBy(
        "share"
    )
    candidates = by_partition.applyInPandas(
        _make_local_bellman_ford(),
        "node bigint, length double, origin bigint, found_in int",
    )
    by_node = routes.unionByName(candidates, allowMissingColumns=True).groupBy("node")
    return materialize(
        by_node.agg(F.min(struct("length", "origin", "found_in")).alias("best")).select(
            "node", "best.*"
        )
    )


def _make_local_union_find(seed: int) -> Callable[[_Batches], _Batches]:
    """Return a function that runs union-find on one partition of links.

    The root is the node with the smallest hash, seeded differently in each iteration. With the smallest ID as root, a
    chain with ascending IDs whose links are in different partitions would shrink by only one node per iteration.
    """

    def find_roots(batches: _Batches) -> _Batches:
        frames = list(batches)
        if not frames:
            return
        links = pd.concat(frames)
        nodes, endpoints = np.unique(
            np.concatenate([links["node"], links["other"]]), return_inverse=True
        )
        hash_order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
        )
        nodes, (src, dst) = nodes[hash_order], np.split(
            np.argsort(hash_order)[endpoints], 2
        )
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        unique_src = np.unique(src)
        yield pd.DataFrame({"node": nodes[unique_src], "root": nodes[root[unique_src]]})

    return find_roots


def _make_local_bellman_ford() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that runs Bellman-Ford on one partition. Each round relaxes links out of just-updated nodes."""

    def relax_links(links: pd.DataFrame) -> pd.DataFrame:
        links = links.sort_values("node")
        nodes, endpoints = np.unique(
            np.concatenate([links["node"], links["other"]]), return_inverse=True
        )
        (src, dst), weights = np.split(endpoints, 2), links["step"].to_numpy()
        offsets = np.searchsorted(src, np.arange(len(nodes) + 1))
        lengths = np.full(len(nodes), np.inf)
        origins = np.zeros(len(nodes), np.int64)
        lengths[src], origins[src] = links["length"], links["origin"]

        frontier = np.flatnonzero(np.isfinite(lengths))
        while len(frontier):
            degrees = offsets[frontier + 1] - offsets[frontier]
            outgoing = np.repeat(
                offsets[frontier] - np.cumsum(degrees) + degrees, degrees
            ) + np.arange(degrees.sum())
            target = dst[outgoing]
            length = lengths[src[outgoing]] + weights[outgoing]
            origin = origins[src[outgoing]]
            sort_order = np.lexsort((origin, length, target))
            is_better = (length < lengths[target]) | (
                (length == lengths[target]) & (origin < origins[target])
            )
            best = sort_order[
                (np.diff(target[sort_order], prepend=-1) > 0) & is_better[sort_order]
            ]
            frontier = target[best]
            lengths[frontier], origins[frontier] = length[best], origin[best]
        routes = pd.DataFrame(
            {
                "node": nodes,
                "length": lengths,
                "origin": origins,
                "found_in": links["share"].iloc[0],
            }
        )
        return routes[np.isfinite(lengths)]

    return relax_links
