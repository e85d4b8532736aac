"""Web-graph jobs: edge parsing, graph summaries and ten-round PageRank.

Jobs take ``(spark, base_dir)`` and read ``link_edges``, ``link_files`` or the
order tables from ``base_dir``.  The file-based forms
(:func:`pagerank_from_edge_files` and friends) take paths of raw edge-list
text files instead.  ``*_SQL`` constants give DuckDB statements of the same
results, used by the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.operators import graph as ops
from lumen.operators.bow_tie import bow_tie
from lumen.session import output_dir
from lumen.sources.files import (parse_tab_ranks, parse_tuple_ranks, read_csv, read_lines,
                                 tab_rank_lines, tuple_rank_lines, write_csv, write_lines)
from lumen.sources.tables import read_table

DEFAULT_LOOKUP_IDS = tuple(range(1, 65))


def _pagerank_sql(edges_sql: str, rounds: int = 10, keep_unreached: bool = False) -> str:
    """DuckDB PageRank over ``edges_sql`` (columns src, dst) as chained CTEs."""
    parts = [f"e AS ({edges_sql})",
             "deg AS (SELECT src, count(*) AS d FROM e GROUP BY src)",
             "ew AS (SELECT e.src, e.dst, 1.0 / deg.d AS w FROM e JOIN deg USING (src))",
             "v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)",
             "r0 AS (SELECT DISTINCT src AS id, 1.0::DOUBLE AS rank FROM e)"]
    for i in range(1, rounds + 1):
        step = (f"SELECT ew.dst AS id, sum(r{i-1}.rank * ew.w) AS s "
                f"FROM ew JOIN r{i-1} ON ew.src = r{i-1}.id GROUP BY ew.dst")
        if keep_unreached:
            parts.append(f"r{i} AS (SELECT v.id, 0.15 + 0.85 * coalesce(c.s, 0) AS rank "
                         f"FROM v LEFT JOIN ({step}) c ON v.id = c.id)")
        else:
            parts.append(f"r{i} AS (SELECT id, 0.15 + 0.85 * s AS rank FROM ({step}))")
    return "WITH " + ",\n".join(parts) + f"\nSELECT id, rank FROM r{rounds}"


_LINK_EDGES = "SELECT src_id AS src, dst_id AS dst FROM link_edges"

# String edges of raw edge-list lines: not a comment, at least one tab.
_LINK_FILE_EDGES = """
SELECT file_name, line_no,
       split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst
FROM link_files
WHERE NOT starts_with(line, '#') AND strpos(line, chr(9)) > 0
"""

_TYPED_LINK_FILE_EDGES = """
SELECT s AS src, d AS dst FROM (
  SELECT CASE WHEN regexp_full_match(trim(split_part(line, chr(9), 1)), '[+-]?[0-9]+')
              THEN try_cast(trim(split_part(line, chr(9), 1)) AS BIGINT) END AS s,
         CASE WHEN regexp_full_match(trim(split_part(line, chr(9), 2)), '[+-]?[0-9]+')
              THEN try_cast(trim(split_part(line, chr(9), 2)) AS BIGINT) END AS d
  FROM link_files
  WHERE NOT starts_with(line, '#') AND strpos(line, chr(9)) > 0)
WHERE s IS NOT NULL AND d IS NOT NULL
"""

PAGERANK_SQL = _pagerank_sql(_LINK_EDGES)
PAGERANK_KEEP_UNREACHED_SQL = _pagerank_sql(_LINK_EDGES, keep_unreached=True)
PAGERANK_STEP_SQL = _pagerank_sql(_LINK_EDGES, rounds=1)
PAGERANK_EDGE_FILES_SQL = _pagerank_sql(
    f"SELECT src, dst FROM ({_LINK_FILE_EDGES})")
PAGERANK_TYPED_EDGE_FILES_SQL = _pagerank_sql(_TYPED_LINK_FILE_EDGES)
PAGERANK_ORDER_PART_EDGES_SQL = _pagerank_sql(
    "SELECT l_orderkey AS src, l_partkey AS dst FROM lineitem "
    "WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL")
PAGERANK_CUSTOMER_PART_EDGES_SQL = _pagerank_sql(
    "SELECT o.o_custkey AS src, l.l_partkey AS dst FROM lineitem l "
    "JOIN orders o ON l.l_orderkey = o.o_orderkey "
    "WHERE o.o_custkey IS NOT NULL AND l.l_partkey IS NOT NULL")
PAGERANK_TOP_PAGES_SQL = f"""
SELECT row_number() OVER (ORDER BY rank DESC, id ASC)::INTEGER AS position, id, rank
FROM ({PAGERANK_SQL}) ORDER BY rank DESC, id ASC LIMIT 100
"""
RANK_LOOKUP_SQL = f"""
SELECT id, rank, round(rank, 2) AS rank_2dp
FROM ({PAGERANK_SQL}) WHERE id BETWEEN 1 AND 64
"""
EDGE_FILE_PARSE_SQL = _LINK_FILE_EDGES
GRAPH_VERTICES_SQL = "SELECT src_id AS id FROM link_edges UNION SELECT dst_id FROM link_edges"
OUT_DEGREES_SQL = "SELECT src_id AS src, count(*)::BIGINT AS out_degree FROM link_edges GROUP BY src_id"
ADJACENCY_LISTS_SQL = """
SELECT src_id AS src, list_sort(list(dst_id)) AS neighbors, count(*)::BIGINT AS out_degree
FROM link_edges GROUP BY src_id
"""


# ---------------------------------------------------------------- table forms

def link_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The link table as ``src, dst`` edges."""
    return read_table(spark, base_dir, "link_edges").select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))


def order_part_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order -> part edges, one per line item, in one id space."""
    li = read_table(spark, base_dir, "lineitem")
    return li.where(F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull()).select(
        F.col("l_orderkey").alias("src"), F.col("l_partkey").alias("dst"))


def customer_part_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer -> part edges, one per line item with a matching order."""
    li = read_table(spark, base_dir, "lineitem").select("l_orderkey", "l_partkey")
    orders = read_table(spark, base_dir, "orders").select("o_orderkey", "o_custkey")
    joined = li.join(orders, li.l_orderkey == orders.o_orderkey, "inner")
    return joined.where(F.col("o_custkey").isNotNull() & F.col("l_partkey").isNotNull()).select(
        F.col("o_custkey").alias("src"), F.col("l_partkey").alias("dst"))


def edge_file_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """String edges from raw edge-list lines; malformed lines are written to quarantine."""
    lines = read_table(spark, base_dir, "link_files")
    edges, quarantine = ops.parse_edge_lines(lines)
    quarantine.write.mode("errorifexists").parquet(output_dir(spark, "edge_file_quarantine"))
    return edges


def graph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page appearing as a link source or destination, once."""
    return ops.vertices(link_edges(spark, base_dir))


def web_graph_bow_tie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of every page, and whether it is in the core, leads to it or hangs off it."""
    return bow_tie(link_edges(spark, base_dir))


def out_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outgoing links per source page, parallel links and self-loops included."""
    return ops.out_degrees(link_edges(spark, base_dir))


def adjacency_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each source page's sorted outgoing neighbours, repeats kept, with the list length."""
    return ops.adjacency(link_edges(spark, base_dir))


def pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten rounds of unnormalised PageRank over ``link_edges``."""
    return ops.pagerank(link_edges(spark, base_dir))


def pagerank_keep_unreached(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-round PageRank in which every page keeps a rank (0.15 when it receives nothing)."""
    return ops.pagerank(link_edges(spark, base_dir), keep_unreached=True)


def pagerank_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """One round from rank 1 at every source."""
    return ops.pagerank(link_edges(spark, base_dir), iterations=1)


def pagerank_partitioned(spark: SparkSession, base_dir: str, partitions: int = 10) -> DataFrame:
    """PageRank over edges hash-partitioned into ``partitions`` parts, written as tuple text."""
    ranks = ops.pagerank(link_edges(spark, base_dir), partitions=partitions)
    path = output_dir(spark, "pagerank_partitioned")
    write_lines(tuple_rank_lines(ranks), "value", path)
    return parse_tuple_ranks(spark.read.text(path), id_type="bigint")


def pagerank_top_pages(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked pages after ten rounds, ties by smaller id, with position."""
    ranks = ops.pagerank(link_edges(spark, base_dir))
    top = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(k)
    pos = Window.orderBy(F.col("rank").desc(), F.col("id").asc())
    return top.select(F.row_number().over(pos).cast("int").alias("position"), "id", "rank")


def rank_lookup(spark: SparkSession, base_dir: str,
                ids: tuple[int, ...] = DEFAULT_LOOKUP_IDS) -> DataFrame:
    """Ranks of chosen pages, exact and rounded half up to two decimals."""
    ranks = ops.pagerank(link_edges(spark, base_dir))
    return ranks.where(F.col("id").isin(sorted(set(ids)))).select(
        "id", "rank", F.round("rank", 2).alias("rank_2dp"))


def pagerank_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages still ranked, total and largest rank after each of the ten rounds."""
    return ops.pagerank_rounds(link_edges(spark, base_dir))


def pagerank_order_part_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-round PageRank over the order-to-part graph of the line items."""
    return ops.pagerank(order_part_edges(spark, base_dir))


def pagerank_customer_part_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-round PageRank over the customer-to-part graph joined from orders and line items."""
    return ops.pagerank(customer_part_edges(spark, base_dir))


# ---------------------------------------------------------------- file forms

def _file_edges(spark: SparkSession, paths: str | list[str], typed: bool,
                name: str, malformed: str = "quarantine") -> DataFrame:
    """Edges of raw edge-list files; malformed lines are quarantined, dropped or fatal."""
    if malformed not in ("quarantine", "drop", "fail"):
        raise ValueError("malformed must be 'quarantine', 'drop' or 'fail'")
    lines = read_lines(spark, paths).withColumnRenamed("value", "line")
    parse = ops.parse_typed_edge_lines if typed else ops.parse_edge_lines
    edges, quarantine = parse(lines)
    if malformed == "quarantine":
        quarantine.write.mode("errorifexists").parquet(output_dir(spark, f"{name}_quarantine"))
    elif malformed == "fail":
        bad = quarantine.orderBy("file_name", "line_no").limit(1).collect()
        if bad:
            raise ValueError(f"malformed edge line {bad[0]['file_name']}:{bad[0]['line_no']} "
                             f"({bad[0]['reason']})")
    return edges.select("src", "dst")


def pagerank_from_edge_files(spark: SparkSession, paths: str | list[str],
                             seed: str = "sources", partitions: int | None = None,
                             name: str = "pagerank_edge_files",
                             malformed: str = "quarantine") -> DataFrame:
    """String-id PageRank of raw edge-list files, written as ``id<TAB>rank`` lines.

    Comment lines are skipped; malformed lines (empty, no tab) are quarantined
    (default), dropped, or raise (``malformed='fail'``).  Returns the written
    ranks read back as ``id STRING, rank DOUBLE``.
    """
    ranks = ops.pagerank(_file_edges(spark, paths, False, name, malformed), seed=seed,
                         partitions=partitions)
    path = output_dir(spark, name)
    write_lines(tab_rank_lines(ranks), "value", path)
    return parse_tab_ranks(spark.read.text(path))


def pagerank_from_typed_edge_files(spark: SparkSession, paths: str | list[str],
                                   name: str = "pagerank_typed_edge_files",
                                   malformed: str = "quarantine") -> DataFrame:
    """64-bit id PageRank of raw edge-list files, written as CSV with header ``id,rank``."""
    ranks = ops.pagerank(_file_edges(spark, paths, True, name, malformed))
    path = output_dir(spark, name)
    write_csv(ranks, path)
    return read_csv(spark, path, "id BIGINT, rank DOUBLE")
