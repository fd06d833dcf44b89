"""Weighted PageRank by power iteration on DataFrames.

Edges are normalised by their source's out-weight once and hash-partitioned by
source; every iteration joins ranks to edges, sums contributions per target,
and adds the teleport share and the mass of dangling nodes (nodes without
out-edges), spread evenly. The dangling mass is a one-row aggregate read as a
scalar subquery. Each iteration's ranks are a reliable checkpoint, which cuts lineage and
keeps every plan small; convergence is checked every few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-4,
    max_iter: int = 300,
    check_every: int = 5,
) -> DataFrame:
    """Return (node, pagerank) for every node of ``edges``; ranks sum to 1.

    Iteration stops when the largest change of any rank per step, measured
    over ``check_every`` steps, is below ``tol`` times the smallest possible
    rank ``(1 - damping) / n``. Ranks that still change more after ``max_iter``
    steps are an error.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, pagerank double")
    out = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = (
        e.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition("src")
        .checkpoint(eager=True)
    )
    flagged = nodes.join(out.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")), "node", "left")
    flagged = flagged.select("node", F.col("_has_out").isNull().alias("dangling")).checkpoint(eager=True)

    ranks = flagged.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    base = (1.0 - damping) / n
    prev = ranks
    for i in range(1, max_iter + 1):
        contrib = (
            norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        # Uncorrelated scalar subquery over the previous (checkpointed) ranks.
        dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        ranks = (
            ranks.select("node", "dangling")
            .join(contrib, "node", "left")
            .select(
                "node",
                "dangling",
                (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + dangling_mass / F.lit(n))).alias("rank"),
            )
            .checkpoint(eager=True)
        )
        if i % check_every == 0:
            step = (
                ranks.join(prev.select("node", F.col("rank").alias("_old")), "node")
                .agg(F.max(F.abs(F.col("rank") - F.col("_old"))))
                .first()[0]
            )
            # Every rank is at least the teleport share ``base``; the change
            # per step bounds the remaining error up to damping / (1 - damping).
            if step is not None and step / check_every < tol * base:
                break
        if i % check_every == 0 or i == 1:
            prev = ranks
    else:
        raise RuntimeError(f"the ranks still change after {max_iter} steps")
    return ranks.select("node", F.col("rank").alias("pagerank"))
