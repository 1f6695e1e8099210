"""Pages that only send readers on to another page, and where they lead.

A chain of redirects may have any length and may never end.  Every redirecting
page points some steps ahead; in each round it takes over the pointer of the
page it points at, so its reach doubles.  A round in which no page reaches an
end shows that all pages still on their way run in circles: if one of them were
only far from its end, another would stand nearer and have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.functions.text import link_target, normalize_title, section_page_title
from pagegraph.lineage import cut_lineage
from pagegraph.operators.graph import attach_links, group_sorted


def redirects_of(digests: DataFrame) -> DataFrame:
    """``(title, target)`` of each title all of whose blocks redirect; the smallest target counts."""
    return (
        digests.groupBy("title")
        .agg(F.min("redirect").alias("target"), F.bool_and(F.col("redirect").isNotNull()).alias("_all"))
        .where("_all")
        .select("title", "target")
    )


def pages_named(targets: DataFrame, titles: DataFrame) -> DataFrame:
    """``(target, page)`` for each distinct ``target`` that names a page.

    That is the page of exactly that title, else the one that
    :func:`~pagegraph.functions.text.section_page_title` gives.
    """
    names = F.array(F.col("target"), section_page_title("target"))
    return (
        targets.select("target")
        .distinct()
        .select("target", F.posexplode(names).alias("_choice", "title"))
        .join(titles.select("title"), "title")
        .groupBy("target")
        .agg(F.min_by("title", "_choice").alias("page"))
    )


def follow_redirects(redirects: DataFrame, titles: DataFrame) -> DataFrame:
    """``(title, target, outcome, final_title, hops)`` of each redirecting title.

    ``outcome`` is ``article`` where the redirects end at a page that does not
    redirect, ``missing`` where they end at a target without a page, and
    ``loop`` where they never end.  ``final_title`` and ``hops``, the number of
    redirects followed, are null unless it is ``article``.
    """
    redirects = cut_lineage(redirects)
    sources = redirects.select(F.col("title").alias("at"), F.lit(True).alias("open"))
    named = pages_named(redirects, titles)
    state = (
        redirects.join(named, "target", "left")
        .select("title", F.col("page").alias("at"), F.lit(1).cast("bigint").alias("hops"))
        .join(sources, "at", "left")
        .select("title", "at", "hops", F.coalesce("open", F.lit(False)).alias("open"))
    )
    under_way = None
    while True:
        state = cut_lineage(state)
        left = state.where("open").count()
        if left == 0 or left == under_way:
            break
        under_way = left
        ahead = state.select(F.col("title").alias("at"), F.col("at").alias("_at"), F.col("hops").alias("_hops"), F.col("open").alias("_open"))
        moved = state.where("open").join(ahead, "at").select(
            "title", F.col("_at").alias("at"), (F.col("hops") + F.col("_hops")).alias("hops"), F.col("_open").alias("open")
        )
        state = state.where("NOT open").unionByName(moved)
    outcome = F.when(F.col("open"), "loop").when(F.col("at").isNull(), "missing").otherwise("article")
    found = outcome == "article"
    return redirects.join(state, "title").select(
        "title",
        "target",
        outcome.alias("outcome"),
        F.when(found, F.col("at")).alias("final_title"),
        F.when(found, F.col("hops")).cast("int").alias("hops"),
    )


def resolve_redirects_of(digests: DataFrame) -> DataFrame:
    """Where every redirecting page of a dump leads; see :func:`follow_redirects`."""
    return follow_redirects(redirects_of(digests), digests.select("title").distinct())


def article_graph_of(digests: DataFrame) -> DataFrame:
    """``(title, links)`` of the pages that do not redirect, with links the way readers follow them.

    A link leads to the page its target names, through redirects to their end;
    self links, repeats and links that lead nowhere are dropped.  Mentions are
    made distinct and each target is looked up once, before links are keyed by it.
    """
    titles = digests.select("title").distinct()
    resolved = cut_lineage(resolve_redirects_of(digests).select("title", "final_title"))
    articles = titles.join(resolved, "title", "left_anti")
    mentions = digests.select("title", F.explode("markups").alias("markup")).select(
        "title", normalize_title(link_target("markup")).alias("target")
    )
    mentions = mentions.distinct()
    ends = pages_named(mentions, titles).join(
        resolved.select(F.col("title").alias("page"), "final_title", F.lit(True).alias("_redirects")), "page", "left"
    )
    ends = ends.select("target", F.when(F.col("_redirects"), F.col("final_title")).otherwise(F.col("page")).alias("dst"))
    links = (
        mentions.join(ends.where("dst IS NOT NULL"), "target")
        .where("title != dst")
        .select(F.col("title").alias("src"), "dst")
        .distinct()
        .join(articles.select(F.col("title").alias("src")), "src", "left_semi")
    )
    return attach_links(articles, group_sorted(links))
