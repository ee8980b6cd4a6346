"""Label propagation from known salaries to postings with the same employer or job title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.operators.joins import join_lookup
from payscope.runtime import checkpoint, stage

ITERATIONS = 20
LINKS_PER_SHARD = 50_000
_ITERATIONS_PER_CHECKPOINT = 5

# Each posting belongs to one employer group and one title group, both scoped to its country.
GROUPINGS = {"employer": "company", "title": "job_title"}


def group_keys() -> dict[str, Column]:
    """Build hash keys for a posting's employer and title groups. Null names form their own groups."""
    return {
        name: F.unhex(F.md5(F.to_json(F.array(F.lit(name), "country", column))))
        for name, column in GROUPINGS.items()
    }


def propagate_labels(rows: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return the rows where `known` is null, with an `estimate`. Requires the `group_keys` columns.

    Unlabelled rows are initialized to the mean of the known values. Each iteration updates them to
    the average of their two group means. Since estimates depend only on the group means, the
    iterations run on the group graph, and the rows are scanned only at the start and the end.
    """
    rows = stage(rows)
    unlabelled = rows.filter(F.col("known").isNull())
    global_mean = rows.agg(F.avg("known")).first()[0]
    if global_mean is None:
        return unlabelled.limit(0).withColumn("estimate", F.lit(None).cast("double"))

    overlaps = _aggregate_group_overlaps(rows)
    nodes = _build_nodes(overlaps)
    node_means = _iterate_node_means(
        nodes, _build_edges(nodes, overlaps), global_mean, iterations
    )
    group_means = checkpoint(nodes.join(node_means, "node").select("group", "mean"))
    for name in GROUPINGS:
        unlabelled = join_lookup(
            unlabelled, group_means.toDF(name, f"{name}_mean"), [name]
        )
    return unlabelled.withColumn(
        "estimate", (F.col("employer_mean") + F.col("title_mean")) / 2
    )


def _aggregate_group_overlaps(rows: DataFrame) -> DataFrame:
    """Aggregate the rows shared by each (`group`, `partner`) pair, emitting both directions."""
    pair_stats = rows.groupBy(*GROUPINGS).agg(
        F.count("*").alias("size"),
        F.count_if(F.col("known").isNull()).alias("unknown"),
        F.zeroifnull(F.sum("known")).alias("known_sum"),
    )
    directed_pairs = F.stack(F.lit(2), *GROUPINGS, *reversed(GROUPINGS)).alias(
        "group", "partner"
    )
    return checkpoint(pair_stats).select(directed_pairs, "size", "unknown", "known_sum")


def _build_nodes(overlaps: DataFrame) -> DataFrame:
    """Assign each group a `node` ID and an `anchor`, the labelled rows' contribution to its mean.

    The IDs are checkpointed before use, so a retry cannot change them.
    """
    group_stats = overlaps.groupBy("group").agg(
        F.sum("size").alias("size"),
        F.sum("unknown").alias("unknown"),
        (F.sum("known_sum") / F.sum("size")).alias("anchor"),
        F.ceil(F.count("*") / LINKS_PER_SHARD).cast("int").alias("shards"),
    )
    return checkpoint(group_stats.withColumn("node", F.monotonically_increasing_id()))


def _build_edges(nodes: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Build each node's adjacency list as parallel arrays of `target` IDs and edge `weight`s.

    Each unlabelled row takes half of its value from the group itself and half from its other
    group. The adjacency list of a high-degree node is sharded across several rows.
    """
    self_loops = nodes.select("group", F.col("group").alias("partner"), "unknown")
    edges = self_loops.unionByName(
        overlaps.filter(F.col("unknown") > 0).select(*self_loops.columns)
    )
    targets = nodes.selectExpr(
        "group", "node AS target", "shards AS target_shards", "size"
    )
    sources = nodes.selectExpr("group AS partner", "node", "shards", "anchor")
    edges = join_lookup(join_lookup(edges, targets, ["group"]), sources, ["partner"])
    shard = F.pmod(F.hash("target"), F.col("shards")).alias("shard")
    weight = (F.col("unknown") / (2 * F.col("size"))).alias("weight")
    out_edges = F.collect_list(F.struct("target", "target_shards", weight)).alias(
        "links"
    )
    adjacency = edges.groupBy("node", shard, "anchor").agg(out_edges)
    array_cols = ["links.target", "links.target_shards", "links.weight"]
    return checkpoint(adjacency.select("node", "shard", "anchor", *array_cols))


def _iterate_node_means(
    nodes: DataFrame, edges: DataFrame, initial_value: float, iterations: int
) -> DataFrame:
    """Return each node's `mean` as used by the final iteration.

    The edges are partitioned and sorted by the join keys once, so iterations shuffle only the means.
    """
    # Without shards, the sums are already partitioned for the next join, which saves a shuffle.
    keys = ["node"] if nodes.agg(F.max("shards")).first()[0] == 1 else ["node", "shard"]
    initial_mean = F.col("anchor") + F.col("unknown") / F.col("size") * initial_value
    means = nodes.select("node", "shards", initial_mean.alias("mean"))
    edges = edges.repartition(*keys).sortWithinPartitions(*keys).persist()
    try:
        edges.count()
        for iteration in range(1, iterations):
            means = _propagate_step(means, edges, keys)
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                means = checkpoint(means)
        return checkpoint(means)
    finally:
        edges.unpersist()


def _propagate_step(means: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    sources = edges.join(means.select("node", shard, "mean").hint("merge"), keys)
    messages = sources.select(
        "*", F.posexplode_outer("target").alias("link", "receiver")
    )
    return messages.groupBy(F.col("receiver").alias("node")).agg(
        F.expr("max(target_shards[link])").alias("shards"),
        F.expr("sum(weight[link] * mean + if(receiver = node, anchor, 0))").alias(
            "mean"
        ),
    )
