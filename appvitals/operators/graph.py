"""Connected components and PageRank on a table of edges with integer node ids.

Both materialize every iteration. This limits recomputation after an executor failure and turns the
join inputs into plain scans, which adaptive query execution (AQE) needs in order to split the
skewed partitions of high-degree nodes.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.periods import explode_range
from appvitals.operators.lineage import as_scratch_table, cached, materialize
from appvitals.operators.slices import explode_slices, repartition_for_parallelism

# Reusing a random ordering for a few passes lets large components absorb their neighbours quickly;
# reseeding periodically keeps long chains shrinking by half.
_PASSES_PER_ORDER = 3

EDGES_PER_SHARD = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with a `component`, the id of a member.

    Each pass assigns every node to the minimum of itself and its neighbours under a random
    ordering, then contracts the graph to the edges between those groups. The number of passes is
    logarithmic in the node count, regardless of diameter (Bögeholz, Brand and Todor, "In-database
    connected component analysis", ICDE 2020). Nodes that only have self-loops are excluded.
    """
    levels = []
    edges = _simple_graph(edges)
    for iteration in count():
        assignments = materialize(
            _min_neighbours(edges, seed=iteration // _PASSES_PER_ORDER)
        )
        levels.append(assignments)
        for endpoint in ("a", "b"):
            edges = edges.join(assignments.toDF(endpoint, "group"), endpoint).drop(
                endpoint
            )
            edges = edges.withColumnRenamed("group", endpoint)
        edges = _simple_graph(edges)
        if edges.isEmpty():
            break
    labels = levels.pop()
    for assignments in reversed(levels):
        labels = assignments.join(
            labels.toDF("component", "merged"), "component", "left"
        ).select("node", F.coalesce("merged", "component").alias("component"))
    return labels


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    shard_size: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute a PageRank `score` per `node` from the directed edges `source`, `target`, `weight`.

    Scores start uniform and always sum to 1: mass not propagated along an edge is redistributed
    uniformly. The scores are therefore a linear combination of terms, where term n is the mass left
    from a uniform distribution after n propagation steps. Each term takes one join and one
    aggregation, with no global sum between iterations. The edges are partitioned once, with
    high-degree sources split into shards of about `shard_size` edges; after that, only the terms
    are shuffled.
    """
    edges = materialize(edges)
    nodes = materialize(_out_weights(edges, shard_size))
    terms = [
        nodes.select("node", "shards", F.lit(1 / max(nodes.count(), 1)).alias("mass"))
    ]
    with cached(_normalize_edges(edges, nodes)) as links:
        for _ in range(iterations):
            contributions = (
                terms[-1]
                .withColumn("shard", explode_range(F.lit(0), F.col("shards") - 1))
                .join(links, ["node", "shard"])
                .groupBy("target", "target_shards")
                .agg(damping * F.sum(F.col("mass") * F.col("share")))
            )
            terms.append(materialize(contributions.toDF("node", "shards", "mass")))
    return _combine_rank_terms(terms)


def _normalize_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each edge's `share` of its source's outgoing weight; partition by `node` and `shard`."""
    targets = nodes.select("node", "shards").toDF("target", "target_shards")
    links = (
        edges.withColumnRenamed("source", "node")
        .join(nodes, "node")
        .join(targets, "target")
        .select(
            "node",
            F.pmod(F.xxhash64("target"), "shards").alias("shard"),
            *targets.columns,
            (F.col("weight") / F.col("outflow")).alias("share"),
        )
    )
    return repartition_for_parallelism(links, "node", "shard").sortWithinPartitions(
        "node", "shard"
    )


def _combine_rank_terms(terms: list[DataFrame]) -> DataFrame:
    """Compute the final scores as a weighted sum of the terms.

    Each iteration shifts the coefficients by one term and assigns the lost mass to term 0.
    """
    tagged = [term.withColumn("wave", F.lit(i)) for i, term in enumerate(terms)]
    all_terms = reduce(DataFrame.union, tagged)
    mass_by_term = dict(all_terms.groupBy("wave").sum("mass").collect())
    coefficients = [1.0]
    for _ in terms[1:]:
        retained_mass = sum(
            coef * mass_by_term.get(i + 1, 0.0) for i, coef in enumerate(coefficients)
        )
        coefficients = [1 - retained_mass, *coefficients]
    score = F.sum(F.col("mass") * F.lit(coefficients)[F.col("wave")])
    return all_terms.groupBy("node").agg(score.alias("score"))


def _simple_graph(edges: DataFrame) -> DataFrame:
    """Return the deduplicated, undirected edges without self-loops."""
    canonical_edges = edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return as_scratch_table(canonical_edges.distinct())


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            min_endpoint.alias("first"), F.explode(F.array("a", "b")).alias("node")
        )
        .groupBy("node")
        .agg(F.min_by("first", hash_node("first")).alias("component"))
    )


def _out_weights(edges: DataFrame, shard_size: int) -> DataFrame:
    """Return each node's total outgoing weight and the number of shards its edges need."""
    endpoints = explode_slices(
        [
            {"node": F.col("source"), "weight": F.col("weight")},
            {"node": F.col("target"), "weight": F.lit(None)},
        ]
    )
    n_shards = F.ceil(F.count("weight") / shard_size).alias("shards")
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"), n_shards)
    )
