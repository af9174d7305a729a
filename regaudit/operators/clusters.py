"""Likely-same-person clusters: connected components over shared keys.

Two registration rows are linked when they share non-blank first and last
names or a local part. Rather than linking rows pairwise (which would emit
all pairs inside a popular name), each row is attached to its key nodes:
the graph is bipartite, rows on one side and keys on the other. Components
are found on the much smaller key graph, whose edges are the distinct
(name key, local key) pairs that some row carries, by star contraction; a
cluster is named by the smallest (source_file, line_no) of the rows on its
keys. Every round is stored so lineage stays short and a lost executor
recomputes one step, not the whole loop.

One cluster may hold a large share of all rows. Values per key are therefore
stored before they are joined back: Spark splits a hot key's rows over several
tasks only when both sides of a join come straight from a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.functions import email_local
from regaudit.session import checkpoint_dir, store_table


def _keyed_rows(registrations: DataFrame) -> DataFrame:
    first, last = F.col("first_name"), F.col("last_name")
    named = first.isNotNull() & last.isNotNull() & (first != "") & (last != "")
    local = email_local("email")
    return registrations.select(
        "source_file", "line_no",
        F.struct(F.col("source_file").alias("f"), F.col("line_no").alias("l")).alias("rid"),
        F.when(named, F.struct(F.lit(0).alias("t"), first.alias("a"), last.alias("b"))).alias("nk"),
        F.when(local.isNotNull(), F.struct(F.lit(1).alias("t"), local.alias("a"), F.lit("").alias("b"))).alias("lk"))


def component_roots(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, root): the smallest node of each node's connected component.

    ``edges`` has columns a and b. Star contraction: each round first hands
    every node's larger neighbours to the smallest node it knows, then does
    the same for its smaller ones, until each component is a star around its
    root. Rounds grow with the logarithm of the number of nodes, however long
    the chains are. A round never makes more links than it was given.
    """
    checkpoint_dir(nodes.sparkSession)
    links = (edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
             .filter(F.col("node") != F.col("to")).distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).checkpoint()
        larger = (both.join(least, "node").filter(F.col("to") > F.col("node"))
                  .select(F.col("to").alias("node"), F.least("node", "least").alias("to"))
                  .distinct().checkpoint())
        least = larger.groupBy("node").agg(F.min("to").alias("least")).checkpoint()
        links = store_table(
            larger.join(least, "node").filter(F.col("to") != F.col("least"))
            .select(F.col("to").alias("node"), F.col("least").alias("to"))
            .unionByName(least.withColumnRenamed("least", "to"))
            .distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == before:
            break
        before = now
    roots = links.select("node", F.col("to").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def registrant_clusters(registrations: DataFrame) -> DataFrame:
    """Per registration row: its cluster's first row and the cluster's size."""
    checkpoint_dir(registrations.sparkSession)
    # The keyed rows feed the nodes, the edges and the final labelling.
    rows = _keyed_rows(registrations).checkpoint(eager=True)
    node_first = (rows.select(F.explode(F.array_compact(F.array("nk", "lk"))).alias("node"), "rid")
                  .groupBy("node").agg(F.min("rid").alias("first"))
                  .checkpoint(eager=True))
    edges = rows.filter(F.col("nk").isNotNull() & F.col("lk").isNotNull()).select(
        F.col("nk").alias("a"), F.col("lk").alias("b")).distinct()
    roots = component_roots(edges, node_first.select("node"))
    firsts = store_table(roots.join(node_first, "node").groupBy("root").agg(F.min("first").alias("cluster")))
    labels = roots.join(firsts, "root").select("node", "cluster")
    by_name = labels.select(F.col("node").alias("nk"), F.col("cluster").alias("_ln"))
    by_local = labels.select(F.col("node").alias("lk"), F.col("cluster").alias("_ll"))
    # Read twice below (sizes and output), so materialise it once.
    labelled = (rows.join(by_name, "nk", "left").join(by_local, "lk", "left")
                .select("source_file", "line_no", F.coalesce("_ln", "_ll", "rid").alias("cluster"))
                .checkpoint(eager=True))
    sizes = store_table(labelled.groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size")))
    return (labelled.join(sizes, "cluster")
            .select("source_file", "line_no", F.col("cluster.f").alias("cluster_file"),
                    F.col("cluster.l").alias("cluster_line"), "cluster_size"))
