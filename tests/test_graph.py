import pytest
from pyspark.sql import functions as F

from lumen.operators import graph as ops
from lumen.plans import graph as plans
from tests.oracle import assert_same, duck

# Small graph with a parallel edge, a self-loop, a sink (6) and a dying chain (4 -> 5).
SMALL = [(1, 2), (1, 3), (1, 3), (2, 3), (3, 1), (3, 3), (3, 6), (4, 5), (5, 1)]


def _ranks(df):
    return {r["id"]: r["rank"] for r in df.collect()}


@pytest.mark.parametrize("rounds,expected", [
    (1, {1: 1.283333, 2: 0.433333, 3: 1.85, 5: 1.0, 6: 0.433333}),
    (2, {1: 1.524167, 2: 0.513611, 3: 1.769722, 6: 0.674167}),
    (10, {1: 0.409454, 2: 0.269792, 3: 0.883284, 6: 0.409454}),
])
def test_pagerank_small_graph(spark, rounds, expected):
    edges = spark.createDataFrame(SMALL, "src long, dst long")
    got = _ranks(ops.pagerank(edges, iterations=rounds))
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_unreached_pages_need_no_rows_between_rounds(spark):
    edges = spark.createDataFrame([(i, 1) for i in range(1, 51)], "src long, dst long")
    rounds = ops._pagerank_rounds(edges, 3, 0.85, "sources", True, None, 1, "src", "dst")
    assert [ranks.count() for _, ranks in rounds] == [1, 1, 50]


def test_pagerank_keep_unreached_small_graph(spark):
    edges = spark.createDataFrame(SMALL, "src long, dst long")
    got = _ranks(ops.pagerank(edges, keep_unreached=True))
    expected = {1: 0.746219, 2: 0.363887, 3: 1.250638, 4: 0.15, 5: 0.2775, 6: 0.510344}
    assert got == pytest.approx(expected, abs=1e-6)


def test_pagerank_independent_of_partitions_and_seed(spark):
    edges = spark.createDataFrame(SMALL * 3 + [(7, 1)] * 40, "src long, dst long")
    a = _ranks(ops.pagerank(edges, partitions=1))
    b = _ranks(ops.pagerank(edges, partitions=7, seed="all"))
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-12)


def test_hub_sources_are_salted(spark):
    # source 9 holds most edges, so it is spread over several salt buckets
    rows = [(9, d) for d in range(200)] + [(d, 9) for d in range(200)]
    edges = spark.createDataFrame(rows, "src long, dst long")
    got = _ranks(ops.pagerank(edges, partitions=4, iterations=2))
    plain = spark.createDataFrame(rows, "src long, dst long")
    ref = _ranks(ops.pagerank(plain, partitions=1, iterations=2))
    assert got == pytest.approx(ref, rel=1e-12)


def test_edge_line_parsing(spark):
    lines = spark.createDataFrame(
        [("f", 1, "# header\tx"), ("f", 2, "1\t2"), ("f", 3, "01\t2\t99"), ("f", 4, ""),
         ("f", 5, "3 4"), ("f", 6, "5\t6 "), ("f", 7, "# mid comment")],
        "file_name string, line_no long, line string")
    edges, bad = ops.parse_edge_lines(lines)
    assert sorted((r.line_no, r.src, r.dst) for r in edges.collect()) == [
        (2, "1", "2"), (3, "01", "2"), (6, "5", "6 ")]
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [(4, "empty_line"), (5, "no_tab")]
    typed, bad2 = ops.parse_typed_edge_lines(lines)
    assert sorted((r.line_no, r.src, r.dst) for r in typed.collect()) == [
        (2, 1, 2), (3, 1, 2), (6, 5, 6)]
    assert sorted(r.line_no for r in bad2.collect()) == [4, 5]


@pytest.mark.parametrize("name", ["graph_vertices", "out_degrees", "adjacency_lists",
                                  "edge_file_parse", "pagerank_step"])
def test_graph_summaries_match_sql(spark, sf_dir, name):
    assert_same(getattr(plans, name)(spark, sf_dir), duck(sf_dir),
                getattr(plans, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["pagerank", "pagerank_keep_unreached", "pagerank_top_pages",
                                  "rank_lookup", "pagerank_order_part_edges",
                                  "pagerank_customer_part_edges", "pagerank_partitioned"])
def test_pagerank_jobs_match_sql(spark, sf_dir, name):
    sql = getattr(plans, name.upper() + "_SQL", plans.PAGERANK_SQL)
    assert_same(getattr(plans, name)(spark, sf_dir), duck(sf_dir), sql)


def test_pagerank_rounds_show_the_cascade(spark):
    edges = spark.createDataFrame(SMALL, "src long, dst long")
    rows = {r["round"]: r for r in ops.pagerank_rounds(edges, iterations=3).collect()}
    assert [rows[i].pages for i in (1, 2, 3)] == [5, 4, 4]
    assert rows[1].rank_sum == pytest.approx(1.283333 + 0.433333 + 1.85 + 1.0 + 0.433333, abs=1e-5)
    assert rows[2].max_rank == pytest.approx(1.769722, abs=1e-6)


def _kids(node):
    name = node.nodeName()
    if name.startswith("AdaptiveSparkPlan"):
        return [node.executedPlan()]
    if name.endswith("QueryStage"):
        return [node.plan()]
    return [node.children().apply(i) for i in range(node.children().size())]


def _reaches_cache_directly(node):
    """True if a single-child path leads to a cache scan without an exchange or sort."""
    while True:
        name = node.nodeName()
        if name.startswith("InMemoryTableScan"):
            return True
        if "Exchange" in name or name.startswith("Sort") or "Shuffle" in name:
            return False
        kids = _kids(node)
        if len(kids) != 1:
            return False
        node = kids[0]


def _rank_side_chain(plan):
    """Node names down the single-child path of the first join's second input."""
    stack = [plan]
    while stack:
        node = stack.pop()
        kids = _kids(node)
        if "Join" in node.nodeName():
            names, cur = [], kids[1]
            while True:
                names.append(cur.nodeName())
                nxt = _kids(cur)
                if len(nxt) != 1:
                    return names
                cur = nxt[0]
        stack.extend(kids)
    return []


def _join_sides(plan):
    """For every join in a physical plan: does each side read a cache scan directly?"""
    found, stack = [], [plan]
    while stack:
        node = stack.pop()
        kids = _kids(node)
        if "Join" in node.nodeName():
            found.append([_reaches_cache_directly(k) for k in kids])
        stack.extend(kids)
    return found


@pytest.mark.parametrize("hub", [False, True])
def test_rounds_do_not_reshuffle_cached_edges(spark, hub):
    from lumen.operators.graph import _SaltedEdges
    rows = SMALL * 50 + [(d % 40 + 10, d) for d in range(800)] + (
        [(9, d) for d in range(800)] if hub else [])
    edges = spark.createDataFrame(rows, "src long, dst long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = _SaltedEdges(edges, 4 if hub else 8)
        assert (salted.hot is not None) == hub
        if hub:  # its edges lie in several partitions
            assert salted.edges.where("src = 9").select(F.spark_partition_id()).distinct().count() > 1
        ranks = salted.degrees.selectExpr("src AS id", "1.0D AS rank")
        totals = salted.round(ranks)
        totals.collect()
        joins = _join_sides(totals._jdf.queryExecution().executedPlan())
        assert any(sides[0] for sides in joins), joins
        if not hub and salted.partitions == int(spark.conf.get("spark.sql.shuffle.partitions")):
            # a second round reuses the first round's aggregate partitioning for the ranks
            again = salted.round(totals.withColumnRenamed("total", "rank"))
            again.collect()
            right = _rank_side_chain(again._jdf.queryExecution().executedPlan())
            first_move = next(i for i, n in enumerate(right) if "Exchange" in n)
            assert "HashAggregate" in right[:first_move], right
        salted.release()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_malformed_edge_lines_policy(spark, tmp_path):
    p = tmp_path / "g.tsv"
    p.write_text("# FromNodeId\tToNodeId\n1\t2\n2\t1\n\n2 3\n")
    ranks = {r.id: r.rank for r in plans.pagerank_from_edge_files(spark, str(p), malformed="drop").collect()}
    assert set(ranks) == {"1", "2"}
    with pytest.raises(ValueError, match="g.tsv:4"):
        plans.pagerank_from_edge_files(spark, str(p), malformed="fail")
