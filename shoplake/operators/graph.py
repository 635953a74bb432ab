"""Graph algorithms as iterated DataFrame joins.

Every loop is a sequence of distributed jobs; the driver only reads one
number per round (how much changed) to decide whether to stop.  Each round's
result is checkpointed to the shared checkpoint folder, which cuts the
lineage (plans stay small however many rounds run) and lets a lost executor
recompute one round instead of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``edges`` holds undirected links between BIGINT node ids.  Min-label
    propagation alternates with pointer jumping (a node adopts its label's
    label), so long chains collapse in a logarithmic number of rounds rather
    than one hop per round.  Returns (node, component).
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a <> b")
    e = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node")))
    labels = nodes.distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        proposals = (e.join(labels.withColumnRenamed("node", "b"), "b")
                     .groupBy("a").agg(F.min("label").alias("proposed")))
        hop = (labels.join(proposals, labels.node == proposals.a, "left")
               .select("node", F.least("label", F.coalesce("proposed", "label")).alias("label")))
        parent = hop.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = (hop.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("grand", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def follow_pointers(links: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Root and distance of every node along a parent pointer (at most one per node).

    ``links`` has one row per node; ``parent`` is null at a root.  Pointer
    doubling: each round a node's pointer jumps to its pointer's pointer and
    the distances add, so chains of any length resolve in log2(length)
    rounds.  A round that resolves no new node proves the rest lie on or
    lead into cycles: they get a null root.  Returns (node, root, depth).
    """
    ensure_checkpoint_dir(links.sparkSession)
    state = links.select(
        F.col(node).alias("node"), F.coalesce(F.col(parent), F.col(node)).alias("ptr"),
        F.when(F.col(parent).isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col(parent).isNull().alias("done")).checkpoint()
    resolved = state.filter("done").count()
    while True:
        nxt = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("ptr2"),
                           F.col("dist").alias("dist2"), F.col("done").alias("done2"))
        stepped = (state.join(nxt, "ptr", "left")
                   .select("node",
                           F.when(F.col("done"), F.col("ptr")).otherwise(F.col("ptr2")).alias("ptr"),
                           F.when(F.col("done"), F.col("dist"))
                           .otherwise(F.col("dist") + F.col("dist2")).alias("dist"),
                           (F.col("done") | F.col("done2")).alias("done"))
                   .checkpoint())
        now = stepped.filter("done").count()
        state = stepped
        if now == resolved:
            break
        resolved = now
    return state.select("node", F.when(F.col("done"), F.col("ptr")).alias("root"),
                        F.when(F.col("done"), F.col("dist")).alias("depth"))


def damped_rank_single_link(links: DataFrame, node: str = "node", target: str = "target",
                            damping: float = 0.85, negligible: float = 1e-18) -> DataFrame:
    """Random-walk rank over a graph where each node links to at most one node.

    The stationary equation is ``rank(v) = c + damping * sum(rank(u), u -> v)``
    with one constant ``c`` for every node (teleport plus evenly spread
    dangling mass), so ``rank = c * S`` with ``S(v) = sum(damping^dist(u, v))``
    over every node u whose link chain passes through v (v itself at
    distance 0), and ``c = 1 / sum(S)`` because ranks sum to 1.

    S is accumulated by pointer doubling: in round j every node hands its
    partial sum, scaled by ``damping^(2^j)``, to its 2^j-th successor, and
    successors jump twice as far.  Chains of any length finish in log2 rounds;
    on cycles the remaining terms shrink doubly exponentially, so about ten
    rounds reach double precision.  Returns (node, rank).
    """
    ensure_checkpoint_dir(links.sparkSession)
    state = links.select(F.col(node).alias("node"), F.col(target).alias("succ"),
                         F.lit(1.0).alias("acc")).checkpoint()
    weight = damping
    while True:
        sent = (state.filter(F.col("succ").isNotNull())
                .groupBy(F.col("succ").alias("node"))
                .agg(F.sum(F.col("acc") * F.lit(weight)).alias("inflow")))
        hop = state.select(F.col("node").alias("succ"), F.col("succ").alias("succ2"))
        state = (state.join(sent, "node", "left").join(hop, "succ", "left")
                 .select("node", F.col("succ2").alias("succ"),
                         (F.col("acc") + F.coalesce("inflow", F.lit(0.0))).alias("acc"))
                 .checkpoint())
        weight = weight * weight
        if weight < negligible or state.filter(F.col("succ").isNotNull()).isEmpty():
            break
    total = state.agg(F.sum("acc")).scalar()
    return state.select("node", (F.col("acc") / total).alias("rank"))
