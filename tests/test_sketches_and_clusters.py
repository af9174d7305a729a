"""Approximate counts against exact ones, and clusters against a brute-force union-find."""

from __future__ import annotations

import duckdb
from frames import registrations

from regaudit.operators import clusters as CL
from regaudit.operators import sketches as SK
from regaudit.plans import analytics
from regaudit.sources.tables import read_registrations


def test_distinct_estimates_within_bounds(spark, medium_dir):
    exact = dict(duckdb.sql(f"""
        SELECT regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(?s)^[^_]*_(.*)\\.[^.]*$', 1),
               count(DISTINCT (first_name, last_name, email, label, first_name IS NULL, last_name IS NULL,
                               email IS NULL, label IS NULL))
        FROM '{medium_dir}/registrations.parquet' GROUP BY 1""").fetchall())
    got = {r.token: r for r in analytics.approx_distinct_registrants_per_day(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for token, n in exact.items():
        assert abs(got[token].approx_people - n) <= max(0.05 * n, 2)
        assert got[token].approx_people <= got[token].rows


def test_heavy_local_parts_bounds(spark, medium_dir):
    rows = duckdb.sql(f"""
        SELECT nullif(regexp_extract(email, '(?s)^(.+?)@', 1), '') AS l, count(*) AS n
        FROM '{medium_dir}/registrations.parquet' WHERE l IS NOT NULL GROUP BY 1""").fetchall()
    total = sum(n for _, n in rows)
    exact = dict(rows)
    got = {r.email_local: r.approx_rows for r in analytics.approx_heavy_local_parts(spark, medium_dir).collect()}
    for local, n in exact.items():
        if n >= 0.005 * total:
            assert local in got
        if n < 0.0025 * total:
            assert local not in got
    for local, est in got.items():
        assert abs(est - exact[local]) <= 0.05 * exact[local]


def test_heavy_hitters_with_tiny_summaries(spark):
    # a hot value spread thinly over many partitions, plus a long tail
    values = [("hot",)] * 3000 + [(f"v{i}",) for i in range(20000)] + [("warm",)] * 200
    df = spark.createDataFrame(values, "x string").repartition(16)
    got = {r.x: r.approx_rows for r in SK.heavy_hitters(df, "x", report_share=0.05, floor_share=0.005).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.05 * 3000


def brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_name, by_local = {}, {}
    for sf, ln, first, last, email in rows:
        rid = (sf, ln)
        find(rid)
        if first and last:
            union(rid, by_name.setdefault((first, last), rid))
        local = None
        if email and "@" in email[1:]:
            local = email[: email.index("@", 1)]
        if local:
            union(rid, by_local.setdefault(local, rid))
    groups = {}
    for rid in parent:
        groups.setdefault(find(rid), []).append(rid)
    out = {}
    for members in groups.values():
        first = min(members)
        for m in members:
            out[m] = (first, len(members))
    return out


def test_clusters_on_a_chain(spark):
    rows = [("f1", 2, "Ann", "Lee", "a@x"), ("f1", 3, "Ann", "Lee", "b@x"), ("f2", 2, "Bo", "Kim", "b@y"),
            ("f2", 3, "Bo", "Kim", "c@y"), ("f3", 2, "", "Kim", "c@z"), ("f3", 3, "Cy", None, "@z"),
            ("f3", 4, None, None, None), ("f0", 9, "Ed", "Wu", "e@x")]
    got = {(r.source_file, r.line_no): ((r.cluster_file, r.cluster_line), r.cluster_size)
           for r in CL.registrant_clusters(registrations(spark, rows)).collect()}
    assert got == brute_force_clusters(rows)
    assert got[("f3", 2)] == (("f1", 2), 5)


def test_rows_of_a_large_cluster_are_split_over_tasks(spark, capsys):
    # Made-up people: all share a local part, so every row belongs to one cluster.
    rows = spark.range(20_000).selectExpr("concat('f', id % 7) AS source_file", "id AS line_no", "concat('N', id % 900) AS first_name",
                                          "'Lee' AS last_name", "concat('a@', id % 5) AS email")
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        clusters = CL.registrant_clusters(rows.repartition(8))
        assert {r.cluster_size for r in clusters.collect()} == {20_000}
        clusters.explain()
        assert "SortMergeJoin(skew=true)" in capsys.readouterr().out
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_clusters_match_brute_force(spark, small_dir):
    regs = read_registrations(spark, small_dir).select("source_file", "line_no", "first_name", "last_name", "email")
    rows = [tuple(r) for r in regs.collect()]
    got = {(r.source_file, r.line_no): ((r.cluster_file, r.cluster_line), r.cluster_size)
           for r in CL.registrant_clusters(regs).collect()}
    assert got == brute_force_clusters(rows)


def test_long_chain_is_one_component(spark):
    # neighbouring numbers linked in shuffled node order, the worst case for label spreading
    edges = spark.range(1000).selectExpr("xxhash64(id) AS a", "xxhash64(id + 1) AS b")
    nodes = spark.range(1002).selectExpr("xxhash64(id) AS node")
    roots = {r.node: r.root for r in CL.component_roots(edges, nodes).collect()}
    chain = {r.a for r in edges.collect()} | {r.b for r in edges.collect()}
    assert {roots[n] for n in chain} == {min(chain)}
    assert sum(root == node for node, root in roots.items()) == 2
