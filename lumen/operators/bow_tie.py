"""Strongly connected components of a link graph, and the bow tie around the largest.

Pages that reach each other form a component.  They are found without following links page by
page from every start:

1. Chains (pages with one link in and one link out) get a single link from end to end.  Every page
   of a chain jumps to its end in steps of doubling length, so long chains cost few rounds.
2. The pages that the busiest page reaches and those that reach it are found.  Pages in both are its
   component, as a rule the large core.  Only links between other pages of the same kind stay.
3. Pages that only send or only receive links are alone in their component and are trimmed.
4. Every page learns the smallest label that reaches it and the smallest that it reaches.  Where
   both are the same, the page belongs to that label's component.  Links between pages that
   differ in either are cut, and the rest goes back to step 3.

The links move once: they are dealt out by page and cached there.  Rounds move only what pages
have to tell, and only pages whose label changed send it on.  Each round's labels are stored.
Results are complete however many rounds that takes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from lumen.sources.tables import written

#: Links that a task sorts in memory.
_LINKS_PER_PART = 2_000_000


def _both_ways(links: DataFrame) -> DataFrame:
    """``id, other, sends`` for both ends of every link."""
    return links.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").alias("other"), F.lit(True).alias("sends")),
        F.struct(F.col("dst").alias("id"), F.col("src").alias("other"), F.lit(False).alias("sends")))))


def count_links(links: DataFrame) -> DataFrame:
    """``id, n_out, n_in`` for every page named; links to itself and those that lack an end are not counted."""
    return _both_ways(links).where("id is not null").groupBy("id").agg(
        F.count_if(F.col("sends") & (F.col("id") != F.col("other"))).alias("n_out"),
        F.count_if(~F.col("sends") & (F.col("id") != F.col("other"))).alias("n_in"))


class Neighbours:
    """Links as both of their pages see them, dealt out by page and cached.

    Joins bring rows about pages to the links, which stay where they are.  A page with more links
    than a part should hold has them in several parts, and its row goes to each.
    """

    def __init__(self, links: DataFrame, pages: DataFrame):
        """``links`` has ``src, dst``, and ``pages`` what :func:`count_links` finds in them."""
        degree = F.col("n_out") + F.col("n_in")
        total = pages.agg(F.sum(degree)).head()[0] or 0
        self.parts = max(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                         math.ceil(total / _LINKS_PER_PART))
        share = math.ceil(total / self.parts)
        # Fewer pages than parts, as each has more than a part's share.
        self.busy = F.broadcast(pages.where(degree > share).select(
            "id", F.ceil(degree / F.lit(share)).cast("int").alias("spread")))
        self.shortcuts: DataFrame | None = None
        self.links = self._dealt(_both_ways(links.where("src <> dst")).join(self.busy, "id", "left").select(
            "id", F.coalesce(F.pmod(F.xxhash64("other"), "spread"), F.lit(0)).cast("int").alias("part"),
            "other", "sends")).sortWithinPartitions("id", "part").persist(StorageLevel.MEMORY_AND_DISK)
        self.links.count()

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.parts, "id", "part")

    def of(self, pages: DataFrame) -> DataFrame:
        """``id, other, sends`` for the links of ``pages``, with the other columns of ``pages``."""
        everywhere = F.explode(F.sequence(F.lit(0), F.coalesce("spread", F.lit(1)) - 1))
        rows = self._dealt(pages.join(self.busy, "id", "left").withColumn("part", everywhere).drop("spread"))
        found = self.links.join(rows, ["id", "part"]).drop("part")
        return found if self.shortcuts is None else found.unionByName(self.shortcuts.join(pages, "id"))

    def within(self, sides: DataFrame) -> DataFrame:
        """``src, dst`` of the links between pages of ``sides`` (``id, side``) that have the same side."""
        sent = self.of(sides).where("sends").select(F.col("id").alias("src"), F.col("other").alias("dst"), "side")
        return sent.join(sides.withColumnRenamed("id", "dst"), ["dst", "side"]).select("src", "dst").distinct()

    def release(self) -> None:
        self.links.unpersist()


def find_chains(neighbours: Neighbours) -> DataFrame:
    """``id, before, after, ring`` for pages with one page linking to them and one that they link to.

    ``before`` and ``after`` are the pages at the ends of the chain.  A chain without ends is a
    ring: ``ring`` is then its smallest page, otherwise null.
    """
    sent, received = F.when(F.col("sends"), F.col("other")), F.when(~F.col("sends"), F.col("other"))
    inner = neighbours.links.groupBy("id").agg(
        F.min(received).alias("before"), F.max(received).alias("last_before"),
        F.min(sent).alias("after"), F.max(sent).alias("last_after")).where(
        "before = last_before and after = last_after")
    chains = written(inner.select("id", "before", "after", F.col("id").alias("low")), "chains")
    while True:
        back = chains.select(F.col("id").alias("before"), F.col("before").alias("further_back"))
        on = chains.select(F.col("id").alias("after"), F.col("after").alias("further_on"),
                           F.col("low").alias("low_on"))
        joined = chains.join(back, "before", "left").join(on, "after", "left")
        chains = written(joined.select(
            "id", F.coalesce("further_back", "before").alias("before"),
            F.coalesce("further_on", "after").alias("after"),
            F.least("low", "low_on").alias("low"),
            F.col("further_back").isNotNull().alias("from_inside"),
            F.col("further_on").isNotNull().alias("to_inside"),
            (F.col("low_on") < F.col("low")).alias("lower")), "chains")
        # While a chain with ends is unfinished, some page of it has just one end inside.
        if not chains.where("from_inside <> to_inside or (lower and to_inside)").head(1):
            return chains.select("id", "before", "after", F.when(
                F.col("from_inside") & F.col("to_inside"), F.col("low")).alias("ring"))


def trim(links: DataFrame) -> DataFrame:
    """``links`` without those that no circle can contain.

    They start at a page without links in or end at one without links out; dropping them may
    leave more of these.
    """
    count = links.count()
    while count:
        received = links.select(F.col("dst").alias("src")).distinct()
        sent = links.select(F.col("src").alias("dst")).distinct()
        links = written(links.join(received, "src", "left_semi").join(sent, "dst", "left_semi"),
                        "trimmed-links")
        before, count = count, links.count()
        if before == count:
            break
    return links


def spread_lowest(neighbours: Neighbours, labels: DataFrame) -> DataFrame:
    """``id, above, below``: the lowest values that reach a page, and that it reaches.

    ``labels`` holds ``id, above, below`` to start from; other pages take no part.  Values move
    along the links until none changes; ``above`` moves forwards, ``below`` backwards.  Nulls are
    higher than any value.
    """
    state = labels.select("id", "above", "below", F.col("above").isNotNull().alias("sends_on"),
                          F.col("below").isNotNull().alias("sends_back"))
    while True:
        told = neighbours.of(state.where("sends_on or sends_back").select(
            "id", F.when(F.col("sends_on"), F.col("above")).alias("above"),
            F.when(F.col("sends_back"), F.col("below")).alias("below")))
        heard = told.select(
            F.col("other").alias("id"), F.when(F.col("sends"), F.col("above")).alias("new_above"),
            F.when(~F.col("sends"), F.col("below")).alias("new_below")).where(
            "new_above is not null or new_below is not null").groupBy("id").agg(
            F.min("new_above").alias("new_above"), F.min("new_below").alias("new_below"))
        state = written(state.select("id", "above", "below").join(heard, "id", "left").select(
            "id", F.least("above", "new_above").alias("above"), F.least("below", "new_below").alias("below"),
            F.expr("coalesce(new_above < above, new_above is not null)").alias("sends_on"),
            F.expr("coalesce(new_below < below, new_below is not null)").alias("sends_back")), "labels")
        if not state.where("sends_on or sends_back").head(1):
            return state.select("id", "above", "below")


def _cyclic_components(links: DataFrame) -> DataFrame | None:
    """``id, component`` for pages in components of two or more; None if there are none."""
    found = None
    while (links := trim(links)).head(1):
        pages = written(count_links(links), "busy-pages")
        top = pages.agg(F.min("id").alias("first"), _busiest().alias("busiest")).head()

        def swapped(page: str) -> Column:
            """The busiest page and the smallest one change places, there and back."""
            return F.when(F.col(page) == top["busiest"], F.lit(top["first"])).when(
                F.col(page) == top["first"], F.lit(top["busiest"])).otherwise(F.col(page))

        neighbours = Neighbours(links, pages)
        try:
            reach = spread_lowest(neighbours, pages.select(
                "id", swapped("id").alias("above"), swapped("id").alias("below")))
            links = written(neighbours.within(reach.where("above <> below").select("id", _side())), "open-links")
        finally:
            neighbours.release()
        whole = reach.where("above = below").select("id", swapped("above").alias("component"))
        found = whole if found is None else found.unionByName(whole)
    return found


def _busiest() -> Column:
    """The page with most links in and out, whichever are fewer."""
    return F.max_by("id", F.struct(F.least("n_out", "n_in"), F.col("id")))


def _side() -> Column:
    return F.struct("above", "below").alias("side")


def bow_tie(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``id, component, pages, zone`` for every page that a link starts or ends at.

    ``component`` is the smallest page of the page's component and ``pages`` its size.  ``zone``
    is ``core`` for the largest component (of equal ones, that with the smallest page), ``in`` for
    other pages that reach it, ``out`` for those reached from it, and ``other``.  Repeated links,
    links of a page to itself and links that lack an end change nothing, but for the pages that
    they name.
    """
    given = links.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    pages = written(count_links(given), "pages")
    neighbours = Neighbours(given, pages)
    try:
        return _around_core(neighbours, pages)
    finally:
        neighbours.release()


def _around_core(neighbours: Neighbours, pages: DataFrame) -> DataFrame:
    """What :func:`bow_tie` returns, from stored tables only."""
    chains = find_chains(neighbours)
    neighbours.shortcuts = written(_both_ways(chains.where("ring is null and before <> after").select(
        F.col("before").alias("src"), F.col("after").alias("dst")).distinct()), "shortcuts")
    # Pages within a chain take no part in the rounds; they learn from its ends.
    ends = pages.join(chains, "id", "left_anti")
    busiest = ends.agg(_busiest().alias("id")).head()["id"]

    start = F.when(F.col("id") == busiest, F.col("id"))
    reach = spread_lowest(neighbours, ends.select("id", start.alias("above"), start.alias("below")))
    cyclic = _cyclic_components(written(neighbours.within(
        reach.where("above is null or below is null").select("id", _side())), "open-links"))
    around = F.when(F.col("above") == F.col("below"), F.col("above"))
    parts = written(reach.select("id", F.coalesce(around, "id").alias("part")) if cyclic is None else reach.join(
        cyclic, "id", "left").select("id", F.coalesce(around, "component", "id").alias("part")), "parts")
    # A page within a chain is in a component with others only if the chain's ends are in one.
    inner = _at_ends(chains, parts, "part").select("id", F.coalesce("ring", F.when(
        F.col("part_before") == F.col("part_after"), F.col("part_before")), "id").alias("part"))
    members = written(parts.unionByName(inner), "members")
    shared = written(members.groupBy("part").agg(
        F.min("id").alias("component"), F.count("*").alias("pages")).where("pages > 1"), "components")
    core = shared.agg(F.max_by(F.struct("part", "component"), F.struct("pages", -F.col("component"))).alias(
        "core")).head()["core"] or members.agg(F.struct(F.min("id").alias("part"), F.min("id").alias(
            "component")).alias("core")).head()["core"]

    if core["part"] != busiest:
        start = F.when(F.col("part") == core["part"], F.col("part"))
        reach = spread_lowest(neighbours, parts.select("id", start.alias("above"), start.alias("below")))
    along = _at_ends(chains, reach, "above", "below").select(
        "id", F.col("above_before").alias("above"), F.col("below_after").alias("below"))
    zone = (F.when(F.col("part") == core["part"], "core").when(F.col("below").isNotNull(), "in")
            .when(F.col("above").isNotNull(), "out").otherwise("other"))
    return members.join(reach.unionByName(along), "id").join(shared, "part", "left").select(
        "id", F.coalesce("component", "id").alias("component"),
        F.coalesce("pages", F.lit(1)).alias("pages"), zone.alias("zone"))


def _at_ends(chains: DataFrame, values: DataFrame, *names: str) -> DataFrame:
    """``chains`` with each of the columns ``names`` of the pages before and after them."""
    for end in ("before", "after"):
        at_end = values.select(F.col("id").alias(end), *(F.col(n).alias(f"{n}_{end}") for n in names))
        chains = chains.join(at_end, end, "left")
    return chains
