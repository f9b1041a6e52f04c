"""Links between facilities and between visit rows, and their components.

Connected components alternate two kinds of star: every node first hands its
smallest neighbour to its larger neighbours, then to its smaller ones. Long
chains so fold up in a number of rounds that grows with the square of the
logarithm of their length. Each round is two aggregates and two joins over the
edges, stored in the shared checkpoint folder, so that a lost executor costs
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.expressions import is_blank
from visitlens.operators import dedup
from visitlens.profile import DEFAULT_PROFILE, Profile
from visitlens.session import shared_folder

def _stars(edges: DataFrame) -> DataFrame:
    """One round: edges (a, b) with a > b move closer to stars around the smallest nodes."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    large = both.filter("b > a").join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(least.withColumnRenamed("m", "b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """node and component (the smallest node id in its component).

    Node ids may be numbers or strings; they only need an order. An edge from
    a node to itself adds the node without linking it.
    """
    shared_folder(edges.sparkSession)
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL").checkpoint()
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    links = given.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        links = _stars(links).checkpoint()
        # Equal counts and hash sums: the round has changed no edge.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    heads = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(heads, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def facility_transfer_graph(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Unordered facility pairs that report the same visit key, with counts.

    Rows are first reduced to distinct (visit key, facility) pairs, so a key
    contributes pairs of its distinct facilities only, never pairs of rows.
    """
    p = profile
    keys = dedup._stat_keys(p)
    kf = dedup.group_stats(visits, p).filter(F.col(dedup._FAC).isNotNull()).select(*keys, dedup._FAC)
    multi = kf.withColumn("_nf", F.count(F.lit(1)).over(Window.partitionBy(*keys))).filter("_nf >= 2")
    a = multi.select(*keys, F.col(dedup._FAC).alias("facility_a"))
    b = multi.select(*[F.col(k).alias(f"{k}_b") for k in keys], F.col(dedup._FAC).alias("facility_b"))
    cond = [F.col(k).eqNullSafe(F.col(f"{k}_b")) for k in keys] + [F.col("facility_a") < F.col("facility_b")]
    return a.join(b, cond).groupBy("facility_a", "facility_b").agg(F.count(F.lit(1)).alias("shared_keys"))


def transfer_network_groups(
    visits: DataFrame, min_shared: int = 5, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Facilities linked by at least ``min_shared`` keys, grouped transitively."""
    links = facility_transfer_graph(visits, profile).filter(F.col("shared_keys") >= min_shared)
    comp = connected_components(links, "facility_a", "facility_b")
    size = F.count(F.lit(1)).over(Window.partitionBy("component"))
    return comp.select(
        F.col("node").alias(profile.facility),
        F.col("component").alias("group_id"),
        size.alias("group_size"),
    )


def patient_identity_clusters(visits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per row: cluster_id (smallest row_id of its person cluster) and size.

    Rows link through a shared non-blank patient id, or a shared facility
    plus non-blank record number. Each identity becomes a node named by the
    smallest row_id carrying it; a row links its (at most two) identities,
    so the graph has one edge per distinct identity pair, not per row pair.
    """
    p = profile
    pid = F.col(p.patient)
    mrn = F.col(p.record_number)
    ids = visits.select(
        p.row_id,
        F.when(~is_blank(pid, p.placeholders), F.concat(F.lit("P|"), pid)).alias("_pid"),
        F.when(
            ~is_blank(mrn, p.placeholders) & F.col(p.facility).isNotNull(),
            F.to_json(F.array(F.lit("M"), F.col(p.facility), mrn)),
        ).alias("_mrn"),
    )
    node_of = (
        ids.select(p.row_id, F.explode(F.array_compact(F.array("_pid", "_mrn"))).alias("_ident"))
        .groupBy("_ident")
        .agg(F.min(p.row_id).alias("_node"))
    )
    pn = node_of.select(F.col("_ident").alias("_pid"), F.col("_node").alias("_pn"))
    mn = node_of.select(F.col("_ident").alias("_mrn"), F.col("_node").alias("_mn"))
    rows = ids.join(pn, "_pid", "left").join(mn, "_mrn", "left")
    edges = rows.filter(F.col("_pn").isNotNull() & F.col("_mn").isNotNull()).select(
        F.col("_pn").alias("src"), F.col("_mn").alias("dst")
    ).distinct()
    nodes_only = node_of.select(F.col("_node").alias("src"), F.col("_node").alias("dst"))
    comp = connected_components(edges.unionByName(nodes_only))
    labelled = rows.join(
        comp.select(F.col("node").alias("_pn"), F.col("component").alias("_c")), "_pn", "left"
    ).join(comp.select(F.col("node").alias("_mn"), F.col("component").alias("_c2")), "_mn", "left")
    cluster = F.coalesce("_c", "_c2", F.col(p.row_id))
    out = labelled.select(p.row_id, cluster.alias("cluster_id"))
    sizes = out.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_rows"))
    return out.join(sizes, "cluster_id").select(p.row_id, "cluster_id", "cluster_rows")


# Reference statement (DuckDB) of the facility transfer graph.

FACILITY_TRANSFER_GRAPH_SQL = """
WITH kf AS (SELECT DISTINCT C_Unique_Patient_ID, Visit_ID, C_Patient_Class, HospitalName
            FROM visit_extract WHERE HospitalName IS NOT NULL)
SELECT a.HospitalName AS facility_a, b.HospitalName AS facility_b, count(*) AS shared_keys
FROM kf a JOIN kf b
  ON a.C_Unique_Patient_ID IS NOT DISTINCT FROM b.C_Unique_Patient_ID
 AND a.Visit_ID IS NOT DISTINCT FROM b.Visit_ID
 AND a.C_Patient_Class IS NOT DISTINCT FROM b.C_Patient_Class
 AND a.HospitalName < b.HospitalName
GROUP BY ALL
"""
