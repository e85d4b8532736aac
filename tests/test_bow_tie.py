"""Components and bow tie against a plain depth-first search."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lumen.operators.bow_tie import Neighbours, bow_tie, count_links
from lumen.session import OUTPUT_DIR_CONF
from tests.test_graph import _join_sides


def reached(starts, links):
    seen, todo = set(starts), list(starts)
    while todo:
        for page in links[todo.pop()]:
            if page not in seen:
                seen.add(page)
                todo.append(page)
    return seen


def plain_bow_tie(edges):
    after, before = defaultdict(list), defaultdict(list)
    for a, b in edges:
        after[a].append(b)
        before[b].append(a)
    component = {}
    for page in sorted({p for edge in edges for p in edge}):
        if page not in component:
            for other in reached([page], after) & reached([page], before):
                component[other] = page
    size = Counter(component.values())
    core = min(size, key=lambda c: (-size[c], c))
    members = [p for p, c in component.items() if c == core]
    leads, hangs = reached(members, before), reached(members, after)
    return {p: (c, size[c], "core" if c == core else "in" if p in leads else
                "out" if p in hangs else "other") for p, c in component.items()}


def found(spark, edges):
    rows = bow_tie(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({r.id for r in rows})
    return {r.id: (r.component, r.pages, r.zone) for r in rows}


@pytest.fixture(scope="module")
def edges():
    """Random graphs side by side, one larger, with long chains and a ring."""
    rng = random.Random(4)
    rows = []
    for k in range(25):
        n, first = rng.randint(2, 40), 100 * k - 1000
        rows += [(first + rng.randrange(n), first + rng.randrange(n))
                 for _ in range(rng.randint(1, int(n * 1.7)))]
    rows += [(rng.randrange(5000, 5200), rng.randrange(5000, 5200)) for _ in range(400)]
    rows += [(9000 + i, 9001 + i) for i in range(300)] + [(9300, 5001), (5002, 8000)]
    rows += [(8000 + i, 8001 + i) for i in range(200)] + [(7000 + i, 7000 + (i + 1) % 61) for i in range(61)]
    return rows + rows[:50]


def test_random_graphs_and_long_chains(spark, edges):
    expected = plain_bow_tie(edges)
    assert {zone for *_, zone in expected.values()} == {"core", "in", "out", "other"}
    assert found(spark, edges) == expected


def test_reversed_links_swap_in_and_out(spark, edges):
    swapped = {"in": "out", "out": "in"}
    assert found(spark, [(b, a) for a, b in edges]) == {
        page: (c, n, swapped.get(zone, zone)) for page, (c, n, zone) in plain_bow_tie(edges).items()}


def test_graphs_without_a_circle(spark):
    assert found(spark, [(3, 3)]) == {3: (3, 1, "core")}
    assert found(spark, [(2, 5), (5, 1), (None, 9)]) == {
        1: (1, 1, "core"), 2: (2, 1, "in"), 5: (5, 1, "in"), 9: (9, 1, "other")}
    assert found(spark, []) == {}


@pytest.fixture(scope="module")
def dense():
    """Many links between few pages, a third of them to one page."""
    rng = random.Random(7)
    rows = [(rng.randrange(300), 5 if rng.random() < 0.3 else rng.randrange(300)) for _ in range(20_000)]
    return rows + [(9, 300), (301, 9)]


def test_rounds_store_pages_and_not_links(spark, dense, tmp_path):
    before = spark.conf.get(OUTPUT_DIR_CONF)
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path))
    try:
        assert found(spark, dense) == plain_bow_tie(dense)
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, before)
    stored = sum(spark.read.parquet(str(p)).count() for p in tmp_path.iterdir())
    assert 0 < stored < len(set(dense))


def test_links_stay_in_place(spark, dense):
    links = spark.createDataFrame(dense, "src long, dst long")
    sources = {a for a, _ in dense}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # links as small as these would be sent to all
    try:
        neighbours = Neighbours(links, count_links(links))
        told = neighbours.of(links.select(F.col("src").alias("id")).distinct())
        assert len(told.collect()) == sum((a != b) * (1 + (b in sources)) for a, b in dense)
        joins = _join_sides(told._jdf.queryExecution().executedPlan())
        neighbours.release()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert any(sides[0] for sides in joins), joins
