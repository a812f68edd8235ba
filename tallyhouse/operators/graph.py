"""Iterative graph algorithms over edges with the bigint columns `src` and `dst`.

Each iteration is a join and a partial aggregation, so a vertex's neighbours are never collected in one task.
Each result is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.storage.scratch import (
    materialize,
    materialize_with_metric,
    get_shared_folder,
)
from tallyhouse.storage.tables import StoredTable

_EDGES_PER_SALT = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `vertex` with a `component`, the ID of a representative vertex of its connected component.

    Each iteration merges every vertex into the lowest-hash member of its closed neighbourhood, then repeats
    on the contracted graph. Even a long chain shrinks by a constant factor per iteration (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). All iterations use the same hash, so a vertex
    that has absorbed many others tends to absorb all its neighbours at once.
    """
    mappings: list[DataFrame] = []
    edge_count = None
    while edge_count != 0:
        mappings.append(materialize(_choose_merge_targets(edges)))
        edges, edge_count = materialize_with_metric(
            _contract_edges(edges, mappings[-1]), F.count("*")
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            F.col("vertex").alias("component"), F.col("component").alias("_final")
        )
        labels = lookup_join(mapping, final_labels, "component").select(
            "vertex", F.coalesce("_final", "component").alias("component")
        )
    return materialize(labels)


def _choose_merge_targets(edges: DataFrame) -> DataFrame:
    min_hash_vertex = F.when(
        F.xxhash64("src") < F.xxhash64("dst"), F.col("src")
    ).otherwise(F.col("dst"))
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("vertex"), min_hash_vertex.alias("offer")
    )
    return candidates.groupBy("vertex").agg(
        F.min_by("offer", F.xxhash64("offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, mapping.toDF(endpoint, f"_new_{endpoint}"), endpoint, "inner"
        )
    endpoints = ("_new_src", "_new_dst")
    non_loop_edges = edges.where("_new_src <> _new_dst")
    return non_loop_edges.select(
        F.least(*endpoints).alias("src"), F.greatest(*endpoints).alias("dst")
    ).distinct()


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_salt: int = _EDGES_PER_SALT,
) -> DataFrame:
    """Run PageRank for a fixed number of iterations, returning the `score` and total `weight_in` per `vertex`.

    Edges must have a positive `weight`. A vertex distributes its score in proportion to its outgoing weights,
    or uniformly to all vertices if it has no outgoing edges. The uniform base score is the mass that wasn't
    propagated along edges, so it is derived from a single sum collected while each iteration is written.

    The edges are partitioned by source once and cached, so iterations shuffle only scores. A source with a
    high out-degree is salted across several partitions, and its score is replicated to each of them.
    """
    merged_edges = materialize(
        edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )
    endpoints = merged_edges.selectExpr(
        "stack(2, src, weight, NULL, dst, NULL, weight) AS (vertex, sent, received)"
    )
    vertices, vertex_count = materialize_with_metric(
        endpoints.groupBy("vertex").agg(
            F.sum("sent").alias("weight_out"),
            F.sum("received").alias("weight_in"),
            F.expr(f"count(sent) DIV {edges_per_salt} + 1 AS salts"),
        ),
        F.count("*"),
    )
    sources = vertices.select(F.col("vertex").alias("src"), "weight_out", "salts")
    share = (
        damping * F.col("weight").cast("double") / F.col("weight_out").cast("double")
    )
    salted = lookup_join(merged_edges, sources, "src").withColumns(
        {"salt": F.pmod(F.xxhash64("dst"), "salts"), "share": share}
    )
    # Materialize first so that Spark can rebuild cached partitions after losing an executor.
    transitions = materialize(salted.select("src", "salt", "dst", "share"))
    transitions = transitions.repartition(
        get_shuffle_partitions(edges.sparkSession), "src", "salt"
    ).persist()
    hot_sources = vertices.where("salts > 1").select("vertex", "salts")

    propagated = vertices.select("vertex", F.lit(0.0).alias("passed")).limit(0)
    base_score = 1 / max(vertex_count, 1)
    has_hot_sources = not hot_sources.isEmpty()
    try:
        for _ in range(iterations if vertex_count else 0):
            scores = propagated.join(
                hot_sources if has_hot_sources else hot_sources.limit(0),
                "vertex",
                "left",
            )
            replicated = scores.selectExpr(
                "vertex AS src",
                "explode(sequence(0L, nvl(salts, 1) - 1)) AS salt",
                "passed",
            )
            contributions = transitions.join(replicated, ["src", "salt"], "left")
            incoming_score = F.sum(
                F.col("share") * (F.zeroifnull("passed") + base_score)
            ).alias("passed")
            propagated, propagated_total = materialize_with_metric(
                contributions.groupBy(F.col("dst").alias("vertex")).agg(incoming_score),
                F.sum("passed"),
            )
            base_score = (1 - propagated_total) / vertex_count
    finally:
        transitions.unpersist()
    scored = vertices.join(propagated, "vertex", "left")
    return scored.select(
        "vertex", (F.zeroifnull("passed") + base_score).alias("score"), "weight_in"
    )


def temporal_reachability(edges: DataFrame, seed_edges: DataFrame) -> DataFrame:
    """Return every `vertex` reachable by a path whose edge timestamps `at` are strictly increasing.

    Paths start with an edge from `seed_edges`. `hops` is the length of the shortest such path, and
    `reached_at` is the earliest arrival over all paths. Iteration n expands only the vertices that an n-edge
    path reached earlier than any shorter path, and the search ends when there are none. Each iteration writes
    only these improvements, and skips edges that precede the earliest of them.
    """
    schema = {"vertex": "bigint", "hops": "int", "reached_at": "timestamp"}
    arrivals_table = StoredTable(
        get_shared_folder(edges.sparkSession).session_child("reach"), schema
    )
    active_edges, hops = seed_edges, 1
    while True:
        arrivals = active_edges.groupBy(F.col("dst").alias("vertex")).agg(
            F.min("at").alias("reached_at")
        )
        visited = arrivals_table.read().selectExpr(
            "vertex AS known", "reached_at AS known_at"
        )
        improved_arrivals = arrivals.join(
            visited, F.expr("vertex = known AND known_at <= reached_at"), "anti"
        )
        arrivals_table.append(
            improved_arrivals.withColumn("hops", F.lit(hops)), version=hops
        )

        frontier = arrivals_table.changes(since=hops).select(
            F.col("vertex").alias("src"), "reached_at"
        )
        frontier_size, earliest_micros = frontier.agg(
            F.count("*"), F.unix_micros(F.min("reached_at"))
        ).first()
        if not frontier_size:
            min_exprs = (F.min(name).alias(name) for name in ("hops", "reached_at"))
            return arrivals_table.read().groupBy("vertex").agg(*min_exprs)
        later_edges = edges.where(
            F.col("at") > F.timestamp_micros(F.lit(earliest_micros))
        )
        active_edges = lookup_join(later_edges, frontier, "src", "inner").where(
            "at > reached_at"
        )
        hops = hops + 1
