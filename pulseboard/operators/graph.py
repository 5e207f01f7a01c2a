"""Graph analytics on the who-reacts-to-whom graph: PageRank and connected components.

Both are iterative joins and aggregates on Spark.  Each round keeps its result,
reads one convergence number back to the driver, and releases the previous
round.  Component rounds are written to the cluster's checkpoint folder as
tables; PageRank cuts its lineage there every few rounds, so a lost executor
recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from pulseboard.session import checkpoint_root, discard, stored

CHECKPOINT_EVERY = 8


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    checkpoint_root(df.sparkSession)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             max_iter: int = 1000) -> DataFrame:
    """PageRank over distinct directed ``src -> dst`` edges.

    Nodes are all ids on edges; teleport is uniform; the rank of nodes with no
    out-edges is spread uniformly; ranks sum to 1.  Iterates until no rank
    changes by more than ``tol``, and fails if that takes over ``max_iter``
    rounds.  Returns (node, rank).

    Ids are replaced by numbers, and the edges are dealt by source once and
    kept there, so a round only moves the ranks and the shares summed per
    target within each task.  An edge from each node to itself hands on its own
    record, so a round reads the previous ranks once.  The same round's single
    action returns the largest change and the next dangling mass.
    """
    _ensure_checkpoint_dir(edges)
    spark = edges.sparkSession
    pairs = stored(edges.select("src", "dst").distinct(), "edges")
    ends = pairs.select(F.col("src").alias("node"), F.lit(1).alias("out")).union(pairs.select("dst", F.lit(0)))
    nodes = stored(ends.groupBy("node").agg(F.sum("out").alias("outdeg")).withColumn("id", F.monotonically_increasing_id()), "nodes")
    n, dangling_count = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("outdeg") == 0)).first()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (pairs.join(nodes.select(F.col("node").alias("src"), F.col("id").alias("from")), "src")
             .join(nodes.select(F.col("node").alias("dst"), F.col("id").alias("to")), "dst").select("from", "to", F.lit(False).alias("own"))
             .union(nodes.select("id", "id", F.lit(True)))
             .repartition(parts, "from").sortWithinPartitions("from").persist(StorageLevel.MEMORY_AND_DISK))
    held = ranks = nodes.select("id", "outdeg", F.lit(1.0 / n).alias("rank"))
    dangling = dangling_count / n
    base = (1.0 - damping) / n
    for i in range(max_iter):
        agg = ranks.join(links, F.col("id") == F.col("from")).groupBy(F.col("to").alias("id")).agg(
            F.sum(F.when(F.col("own"), 0.0).otherwise(F.col("rank") / F.col("outdeg"))).alias("_in"),
            F.max(F.when(F.col("own"), F.col("rank"))).alias("_old"), F.max(F.when(F.col("own"), F.col("outdeg"))).alias("outdeg"))
        new = agg.select("id", "outdeg", "_old",
                         (F.lit(base) + F.lit(damping) * (F.col("_in") + F.lit(dangling / n)))
                         .alias("rank"))
        new = new.checkpoint() if (i + 1) % CHECKPOINT_EVERY == 0 else \
            new.persist(StorageLevel.MEMORY_AND_DISK)
        delta, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("outdeg") == 0, F.col("rank"))), F.lit(0.0))).first()
        held.unpersist()
        held, ranks = new, new.drop("_old")
        if delta is None or delta <= tol:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {delta} after {max_iter} rounds")
    links.unpersist()
    return nodes.join(ranks, "id").select("node", "rank")


def component_labels(edges: DataFrame) -> DataFrame:
    """The component of every node on an edge: (node, component), the smallest id reachable.

    Alternates two steps that only ever replace edges by edges to smaller
    nodes: every node's larger neighbours, then its smaller ones, are hung on
    the smallest node it knows.  A chain shrinks to a star in a number of
    rounds that grows with the logarithm of its length, and the loop ends only
    when nothing changes.  Every step is written out, so that the next one
    plans with real sizes and adaptive execution can split its join when one
    node has most edges; a round's tables go once the next one has read them.
    """
    links = stored(edges.where(F.col("src") != F.col("dst"))
                   .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = stored(both.groupBy("src").agg(F.min("dst").alias("low"))
                     .select("src", F.least("src", "low").alias("low")), "smallest-neighbours")
        hung = stored(both.join(low, "src").where("dst > src")
                      .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct(), "links")
        least = stored(hung.groupBy("src").agg(F.min("dst").alias("low")), "smallest-neighbours")
        joined = hung.join(least, "src")
        used = (links, low, hung, least)
        links = stored(joined.where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                       .union(least.select("src", F.col("low").alias("dst"))).distinct(), "links")
        for table in used:
            discard(table)
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return (links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .union(links.select("dst", "dst").distinct()))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``src``-``dst`` graph: (node, component, size).

    A component is named by its smallest id (code point order).  Nodes whose
    only edge is to themselves are components of one.
    """
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    labels = (nodes.join(component_labels(edges), "node", "left")
              .select("node", F.coalesce("component", "node").alias("component")))
    labels = stored(labels, "components")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
