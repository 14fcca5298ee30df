"""Link-based page importance (PageRank with teleport and dangling mass).

Each iteration is one join of the current ranks with the weighted edges on the
source, one partially aggregated sum on the target, and a one-row sum of the
rank held by pages without out-links, broadcast to every page.  An iteration
refers to the previous ranks twice, so lineage (and the plan) is cut every few
iterations with a reliable checkpoint into the cluster's shared checkpoint
folder; a lost executor recomputes at most those few iterations.  Convergence is
tested between consecutive checkpoints.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import checkpoint_root


def link_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
              tolerance: float = 1e-12, checkpoint_every: int = 4) -> DataFrame:
    """Solve ``rank(v) = (1-d)/N + d * (sum over (u,v) of rank(u)/out(u) + D/N)``.

    ``nodes`` has a column ``node``; ``edges`` has distinct ``src``/``dst`` pairs
    between nodes.  ``D`` is the total rank of nodes with no out-edges.  Iterates
    from the uniform vector until the L1 change between two checkpoints
    (``checkpoint_every`` iterations apart) is below ``tolerance``.  An iteration
    shrinks the change by ``damping``, which bounds their number; ranks that have not
    settled by then are an error.  Returns ``(node, rank)``.
    """
    checkpoint_root(nodes.sparkSession)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    node_info = (nodes.join(out_deg.withColumnRenamed("src", "node"), "node", "left")
                 .select("node", F.coalesce("_out", F.lit(0)).alias("_out"))).checkpoint()
    weighted = (edges.join(node_info.withColumnRenamed("node", "src"), "src")
                .select("src", "dst", (F.lit(1.0) / F.col("_out")).alias("_w"))).checkpoint()

    ranks = node_info.select("node", "_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    saved = ranks
    most = math.ceil(math.log(tolerance / 4) / math.log(damping)) + 2 * checkpoint_every if damping > 0 else checkpoint_every
    for it in range(1, most + checkpoint_every):
        dangling = ranks.where(F.col("_out") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_d"))
        contrib = (weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("_w")).alias("_in")))
        teleport = F.lit((1.0 - damping) / n)
        ranks = (node_info.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
                 .crossJoin(F.broadcast(dangling))
                 .select("node", "_out",
                         (teleport + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.col("_d") / F.lit(n)))
                         .alias("rank")))
        if it % checkpoint_every == 0:
            ranks = ranks.checkpoint()
            delta = (ranks.alias("a").join(saved.alias("b"), "node")
                     .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0])
            saved = ranks
            if delta is not None and delta < tolerance:
                return ranks.select("node", "rank")
    raise ArithmeticError(f"link ranks did not settle within {tolerance} in {most} iterations")
