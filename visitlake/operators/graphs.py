"""Graph operators as iterated joins: connected components and reference-chain walks.

Both loop on the Spark driver only over counts: each round is a set of
distributed joins and aggregations, and the state is checkpointed to the
session's reliable checkpoint folder every round, so lineage stays short and
a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.session import stored


def star_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph; label = smallest node.

    ``edges`` holds two columns, the ends of each edge; loops, repeats and
    NULL ends are ignored. Returns (node, label) for every node of an edge to
    another node. Each round hangs the neighbours of every node onto its
    smallest neighbour, first the larger ones, then the smaller ones, which
    halves path lengths; the loop ends when a round changes nothing, so the
    number of rounds grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    links = stored(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links"
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        links = both.join(nearest, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()
        smallest = links.groupBy("hi").agg(F.min("lo").alias("m"))
        links = stored(
            links.join(smallest, "hi")
            .select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("m").alias("lo"))
            .where("hi != lo")
            .distinct(),
            "links",
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("label")).unionByName(
                links.select(F.col("lo").alias("node"), F.col("lo").alias("label")).distinct()
            )
        before = state


def connected_components(links: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Connected components of the bipartite graph node -- key; label = smallest node.

    ``links`` holds one row per (node, key) link. Returns (node, label) for
    every node with a link. The nodes of a key are tied to its smallest node,
    so a key shared by very many nodes costs one edge for each of them.
    """
    pairs = links.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct()
    hubs = pairs.groupBy("k").agg(F.min("n").alias("hub"))
    found = star_components(pairs.join(hubs, "k").select("n", "hub"))
    return (
        pairs.select("n")
        .distinct()
        .join(found, F.col("n") == F.col("node"), "left")
        .select(F.col("n").alias(node), F.coalesce("label", "n").alias("label"))
    )


def with_marked_descendants(nodes: DataFrame, id_col: str, parent_col: str, marked_col: str) -> DataFrame:
    """Ids of the nodes that are marked or from which a marked node descends over any number of parent references.

    A reference that names no node leads nowhere; on a cycle every node
    descends from every other. Each round doubles the distance that marks
    travel, so the number of rounds grows with the logarithm of the longest
    chain, and only nodes that have a parent or are one take part.
    """
    refs = nodes.where(F.col(parent_col).isNotNull()).select(F.col(id_col).alias("node"), F.col(parent_col).alias("up"))
    marked = nodes.where(marked_col).select(F.col(id_col).alias("node"))
    refs = stored(refs.join(nodes.select(F.col(id_col).alias("up")).distinct(), "up", "left_semi").select("node", "up"), "references")
    linked = refs.select("node").union(refs.select("up")).distinct()
    reached = stored(marked.join(linked, "node", "left_semi").distinct(), "marked")
    before = reached.count()
    while before:
        reached = stored(reached.union(reached.join(refs, "node").select("up")).distinct(), "marked")
        now = reached.count()
        if now == before:
            break
        before = now
        further = refs.select(F.col("node").alias("up"), F.col("up").alias("next"))
        refs = stored(refs.join(further, "up").select("node", F.col("next").alias("up")).distinct(), "references")
    return marked.union(reached).distinct().withColumnRenamed("node", id_col)


def walk_to_root(nodes: DataFrame, id_col: str, parent_col: str, max_rounds: int = 10_000) -> DataFrame:
    """Follow parent references from every node that has one, to the end of its chain.

    Returns (id, root_id, depth, ended) with ``ended`` one of 'root' (a node
    without parent reached), 'dangling' (a parent naming no node) and
    'cycle' (a node revisited; root_id is the smallest id on the cycle and
    depth counts the references followed before the revisit). Each round
    advances every unfinished walk by one reference with one join; only
    walks still in progress take part in the next round.
    """
    ids = nodes.select(F.col(id_col).alias("p")).distinct().withColumn("p_exists", F.lit(True))
    with_parent = nodes.where(F.col(parent_col).isNotNull()).select(
        F.col(id_col).alias("cur"), F.col(parent_col).alias("p")
    )
    step = (
        with_parent.join(ids, "p", "left")
        .unionByName(
            nodes.where(F.col(parent_col).isNull()).select(
                F.col(id_col).alias("cur"), F.lit(None).cast("string").alias("p"), F.lit(None).cast("boolean").alias("p_exists")
            )
        )
        .checkpoint()
    )
    walks = with_parent.select(
        F.col("cur").alias("start"), "cur", F.lit(0).alias("depth"), F.array("cur").alias("path")
    ).checkpoint()
    done: DataFrame | None = None
    for _ in range(max_rounds):
        if walks.isEmpty():
            break
        s = walks.join(step, "cur")
        pos = F.array_position("path", F.col("p"))
        ended = (
            F.when(F.col("p").isNull(), F.lit("root"))
            .when(F.col("p_exists").isNull(), F.lit("dangling"))
            .when(pos > 0, F.lit("cycle"))
        )
        s = s.withColumn("ended", ended).checkpoint()
        finished = s.where(F.col("ended").isNotNull()).select(
            F.col("start").alias("id"),
            F.when(F.col("ended") == "cycle", F.array_min(F.slice("path", pos, F.size("path")))).otherwise(F.col("cur")).alias(
                "root_id"
            ),
            F.col("depth").cast("int").alias("depth"),
            "ended",
        )
        done = finished if done is None else done.unionByName(finished)
        walks = (
            s.where(F.col("ended").isNull())
            .select("start", F.col("p").alias("cur"), (F.col("depth") + 1).alias("depth"), F.concat("path", F.array("p")).alias("path"))
            .checkpoint()
        )
    else:
        raise RuntimeError(f"chains did not end in {max_rounds} rounds")
    if done is None:
        spark = nodes.sparkSession
        return spark.createDataFrame([], "id string, root_id string, depth int, ended string")
    return done
