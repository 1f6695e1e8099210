"""The link graph of a dump and the reports built on it.

Every function takes either page blocks ``(dump_file, byte_offset, record)``
or their digests (:func:`chunk_digests`, :func:`page_digests`) and returns a
DataFrame.  Page texts are read once per job: each block is reduced to a
narrow digest -- its key, normalized title and link markups -- which is
persisted (memory, spilling to local disk) and feeds every relation of the
job: titles, mentions, edges and counts.  Prose never reaches a shuffle.

Repeated chunks need care only where mentions are *counted*.  Sets (titles,
distinct edges) are immune to repeats, so the graph never de-duplicates
blocks; mention counts de-duplicate the narrow digests on their block key
instead of shuffling page texts.

Skew: a hub title can be the target of a large share of all links.  Links are
made distinct on the whole ``(src, dst)`` pair before anything is keyed by
target, counts per target aggregate partially in every task, and the
existence check of targets is a shuffled join whose skewed partitions adaptive
execution splits (or a broadcast when the title set turns out small at
runtime).  Nothing collects the linkers of one page into a single row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegraph.functions.text import (
    PAGE_END,
    PAGE_START,
    TAB,
    VERTEX_MARKER,
    let,
    link_markups,
    link_target,
    normalize_title,
    page_body,
    page_title,
    redirect_target,
)
from pagegraph.operators.graph import attach_links, clean_edges, group_sorted, in_degrees
from pagegraph.sources.dump import BLOCK_KEY, boundary_of, page_blocks, read_tagged_records, stitch


#: What the target of a link to a category begins with.
CATEGORY = "Category:"
DIGEST_KEY = ["dump_file", "byte_offset", "pos"]
DIGEST = ["title", "markups", "redirect"]


def _digest(record: Column, strict: bool) -> Column:
    """The fields ``DIGEST`` of a page block; its text, body and links are each found once."""

    def fields(rec: Column, body: Column, markups: Column) -> Column:
        title = normalize_title(page_title(rec, strict))
        return F.struct(*[c.alias(name) for c, name in zip((title, markups, redirect_target(body, markups)), DIGEST)])

    found = lambda body: F.filter(link_markups(body), lambda x: x != "")
    return let(record, lambda rec: let(page_body(rec), lambda body: let(found(body), lambda m: fields(rec, body, m))))


def page_digests(blocks: DataFrame, strict: bool = True) -> DataFrame:
    """``(dump_file, byte_offset, pos, title, markups, redirect)`` per page block, persisted.

    ``markups`` holds every non-empty ``[[X]]`` of the body, left to right;
    ``redirect`` the target of a page that only sends readers on, else null.
    With ``strict`` a block without ``<title>`` ... ``</title>`` fails the job.
    Blocks scanned from files carry no offset and get a unique ``pos``.
    """
    pos = F.when(F.col("byte_offset").isNull(), F.monotonically_increasing_id()).otherwise(F.lit(0).cast("bigint"))
    digests = blocks.select("dump_file", "byte_offset", pos.alias("pos"), _digest(F.col("record"), strict).alias("_digest"))
    return digests.select(*DIGEST_KEY, "_digest.*").persist(StorageLevel.MEMORY_AND_DISK)


def chunk_digests(chunks: DataFrame, strict: bool = True) -> DataFrame:
    """Digests of every page block of a chunk table, from one pass over the chunk texts.

    Each chunk becomes one persisted narrow row: the digests of the blocks that
    lie inside it (keyed by the chunk's offset and the block's place in it) and,
    for the rare chunks at a block boundary, the text a block crossing chunks
    needs.  Those boundary rows are stitched into whole blocks (keyed by their
    true offset, ``pos`` -1) and digested the same way.
    """
    base = chunks.select("dump_file", "byte_offset", "xml")
    segs = F.split(F.col("xml"), PAGE_START)
    inside = F.filter(
        F.transform(segs, lambda s, i: F.struct(i.cast("bigint").alias("pos"), s.alias("seg"))),
        lambda b: (b["pos"] > 0) & b["seg"].contains(PAGE_END),
    )

    def digest(b: Column) -> Column:
        record = F.concat(F.lit(PAGE_START), F.substring_index(b["seg"], PAGE_END, 1), F.lit(PAGE_END))
        return F.struct(b["pos"].alias("pos"), _digest(record, strict).alias("digest"))

    per_chunk = base.select(
        "dump_file",
        "byte_offset",
        F.transform(inside, digest).alias("_blocks"),
        boundary_of(F.col("xml"), F.col("byte_offset")).alias("_boundary"),
    ).select("dump_file", "byte_offset", "_blocks", "_boundary.*").persist(StorageLevel.MEMORY_AND_DISK)
    local = per_chunk.select("dump_file", "byte_offset", F.explode("_blocks").alias("b")).select(
        "dump_file", "byte_offset", "b.pos", "b.digest.*"
    )
    boundary = (
        per_chunk.where(F.col("carry").isNotNull() | F.col("piece").isNotNull())
        .select("dump_file", "byte_offset", "next_offset", "carry", "carry_offset", "piece", "whole")
        .dropDuplicates(["dump_file", "byte_offset"])
    )
    crossing = stitch(boundary, per_chunk.select("dump_file", "byte_offset"))
    if crossing is None:
        return local
    spanning = crossing.select(
        "dump_file", "byte_offset", F.lit(-1).cast("bigint").alias("pos"), _digest(F.col("record"), strict).alias("_digest")
    ).select(*DIGEST_KEY, "_digest.*")
    return local.unionByName(spanning)


def as_digests(pages: DataFrame, strict: bool = True) -> DataFrame:
    """Digests of page blocks, or the input itself when it already holds digests."""
    return pages if "markups" in pages.columns else page_digests(pages, strict)


def _titles(d: DataFrame) -> DataFrame:
    return d.select("title").distinct()


def _mentions(d: DataFrame) -> DataFrame:
    """``(src, markup, dst, piped)`` per mention; repeats of a block count again."""
    return d.select(F.col("title").alias("src"), F.explode("markups").alias("markup")).select(
        "src",
        "markup",
        normalize_title(link_target("markup")).alias("dst"),
        F.col("markup").contains("|").alias("piped"),
    )


def _distinct_mentions(d: DataFrame) -> DataFrame:
    """Mentions of each distinct block once: repeated chunks removed on the narrow digests."""
    return _mentions(d.dropDuplicates(DIGEST_KEY))


def _clean_edges(d: DataFrame) -> DataFrame:
    return clean_edges(_mentions(d), _titles(d))


def _graph(d: DataFrame) -> DataFrame:
    titles = _titles(d)
    return attach_links(titles, group_sorted(clean_edges(_mentions(d), titles)))


def _in_degrees(d: DataFrame) -> DataFrame:
    # Counts per target come first, so that the join with the titles gets one row per target.
    pairs = _mentions(d).select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    return in_degrees(pairs, _titles(d))


def wanted_targets(mentions: DataFrame, titles: DataFrame) -> DataFrame:
    """``(target, linking_pages, mentions)`` of the targets of ``mentions`` (``src, dst``) that are no title.

    Mentions are counted by source and target, then by target, and only one row
    per target meets the titles, so a hub page does not gather in one task.
    """
    per_source = mentions.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    counts = per_source.groupBy("dst").agg(
        F.count(F.lit(1)).alias("linking_pages"), F.sum("n").alias("mentions")
    )
    return counts.join(titles, "dst", "left_anti").select(F.col("dst").alias("target"), "linking_pages", "mentions")


def page_titles_of(blocks: DataFrame, strict: bool = True) -> DataFrame:
    """Distinct normalized page titles (the vertices)."""
    if "markups" in blocks.columns:
        return _titles(blocks)
    return blocks.select(normalize_title(page_title("record", strict)).alias("title")).distinct()


def mention_rows_of(pages: DataFrame, distinct_blocks: bool = True) -> DataFrame:
    """``(src, markup, dst, piped)`` per mention; with ``distinct_blocks`` repeated blocks count once."""
    d = as_digests(pages)
    return _distinct_mentions(d) if distinct_blocks else _mentions(d)


def link_graph_of(blocks: DataFrame, strict: bool = True) -> DataFrame:
    """``(title, links)``: every page with its ascending, distinct, clean out-links."""
    return _graph(as_digests(blocks, strict))


def clean_edges_of(blocks: DataFrame, strict: bool = True) -> DataFrame:
    """Distinct ``(src, dst)`` links between two different existing pages."""
    return _clean_edges(as_digests(blocks, strict))


def in_degrees_of(blocks: DataFrame) -> DataFrame:
    """``(title, in_links)``: distinct other pages linking to each page."""
    return _in_degrees(as_digests(blocks))


def orphan_pages_of(blocks: DataFrame) -> DataFrame:
    """Pages no other page links to after cleaning."""
    return in_degrees_of(blocks).where(F.col("in_links") == 0).select("title")


def sink_pages_of(blocks: DataFrame) -> DataFrame:
    """Pages that keep no out-link after cleaning."""
    return link_graph_of(blocks).where(F.size("links") == 0).select("title")


def degree_distribution_of(blocks: DataFrame) -> DataFrame:
    """``(kind, degree, pages)`` for in- and out-degrees, degree 0 included."""
    d = as_digests(blocks)
    out = _graph(d).groupBy(F.size("links").cast("bigint").alias("degree")).agg(F.count(F.lit(1)).alias("pages"))
    inn = _in_degrees(d).groupBy(F.col("in_links").alias("degree")).agg(F.count(F.lit(1)).alias("pages"))
    return out.select(F.lit("out").alias("kind"), "degree", "pages").unionByName(
        inn.select(F.lit("in").alias("kind"), "degree", "pages")
    )


def reciprocal_links_of(blocks: DataFrame) -> DataFrame:
    """``(page_a, page_b)``: pages that link to each other, ``page_a < page_b``.

    A self-join of the distinct edges on the reversed pair: both sides are keyed
    by the whole pair, so a hub spreads over many partitions.
    """
    edges = clean_edges_of(blocks)
    fwd = edges.where(F.col("src") < F.col("dst")).select(F.col("src").alias("page_a"), F.col("dst").alias("page_b"))
    back = edges.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("page_a"), F.col("src").alias("page_b"))
    return fwd.join(back, ["page_a", "page_b"], "left_semi")


def _mention_flags(d: DataFrame) -> DataFrame:
    """Distinct-block mentions with ``self`` and ``red`` flags.

    ``red`` marks a non-self mention whose target names no page.  The target
    check is a left join on the (distinct) titles, flagged instead of filtered
    so that every mention survives for counting.
    """
    titles = _titles(d).select(F.col("title").alias("dst"), F.lit(True).alias("_page"))
    m = _distinct_mentions(d).select("src", "dst", "piped").withColumn("self", F.col("src") == F.col("dst"))
    return m.join(titles, "dst", "left").select(
        "src", "dst", "piped", "self", (~F.col("self") & F.col("_page").isNull()).alias("red")
    )


def wanted_pages_of(blocks: DataFrame) -> DataFrame:
    """``(target, linking_pages, mentions)``: red-link targets, the empty one included."""
    d = as_digests(blocks)
    titles = _titles(d).select(F.col("title").alias("dst"))
    return wanted_targets(_distinct_mentions(d).select("src", "dst").where(F.col("src") != F.col("dst")), titles)


def red_wants_of(blocks: DataFrame) -> DataFrame:
    """Distinct ``(src, target)`` links to titles that have no page, the empty one included."""
    d = as_digests(blocks)
    links = _mentions(d).where(F.col("src") != F.col("dst")).select("src", F.col("dst").alias("target")).distinct()
    return links.join(_titles(d).select(F.col("title").alias("target")), "target", "left_anti").select("src", "target")


def category_members_of(blocks: DataFrame) -> DataFrame:
    """Distinct ``(category, title)``: a page is in each category that one of its blocks links to."""
    links = _mentions(as_digests(blocks)).where(F.col("dst").startswith(CATEGORY) & (F.length("dst") > len(CATEGORY)))
    return links.select(F.substring("dst", F.lit(len(CATEGORY) + 1), F.length("dst")).alias("category"), F.col("src").alias("title")).distinct()


def _audit(d: DataFrame) -> DataFrame:
    counts = _mention_flags(d).groupBy(F.col("src").alias("title")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_if("piped").alias("piped"),
        F.count_if("self").alias("self_links"),
        F.count_if("red").alias("red_links"),
    )
    clean = _graph(d).select("title", F.size("links").cast("bigint").alias("clean_links"))
    zero = F.lit(0).cast("bigint")
    return clean.join(counts, "title", "left").select(
        "title",
        F.coalesce("mentions", zero).alias("mentions"),
        F.coalesce("piped", zero).alias("piped"),
        F.coalesce("self_links", zero).alias("self_links"),
        F.coalesce("red_links", zero).alias("red_links"),
        "clean_links",
    )


def page_link_audit_of(blocks: DataFrame) -> DataFrame:
    """Per page: mentions, piped, self, red and clean links; zeros for pages with none."""
    return _audit(as_digests(blocks))


def link_graph_summary_of(blocks: DataFrame) -> DataFrame:
    """One row: pages, mention kinds, clean edges, sinks, orphans and the largest in-degree."""
    d = as_digests(blocks)
    audit = _audit(d).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("mentions").alias("mentions"),
        F.sum("piped").alias("piped"),
        F.sum("self_links").alias("self_links"),
        F.sum("red_links").alias("red_links"),
        F.sum("clean_links").alias("clean_edges"),
        F.count_if(F.col("clean_links") == 0).alias("sink_pages"),
    )
    ins = _in_degrees(d).agg(
        F.count_if(F.col("in_links") == 0).alias("orphan_pages"),
        F.max("in_links").alias("max_in_degree"),
    )
    zero = F.lit(0).cast("bigint")
    # Two one-row aggregates, stacked and folded into one row.
    both = audit.unionByName(ins, allowMissingColumns=True).agg(
        *[
            F.max(c).alias(c)
            for c in (
                "pages",
                "mentions",
                "piped",
                "self_links",
                "red_links",
                "clean_edges",
                "sink_pages",
                "orphan_pages",
                "max_in_degree",
            )
        ]
    )
    return both.select(*[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in both.columns])


def merged_title_report_of(blocks: DataFrame) -> DataFrame:
    """``(title, blocks, spellings)`` for normalized titles held by several distinct block texts.

    Blocks without a title are left out.

    Block texts are compared by SHA-256 digest, so the shuffle carries 32 bytes
    per block instead of the page text.
    """
    pg = blocks.select(
        F.sha2("record", 256).alias("_digest"),
        page_title("record", strict=False).alias("raw_title"),
    ).where(F.col("raw_title").isNotNull()).withColumn("title", F.translate("raw_title", " ", "_"))
    return (
        pg.groupBy("title")
        .agg(F.count_distinct("_digest").alias("blocks"), F.count_distinct("raw_title").alias("spellings"))
        .where(F.col("blocks") > 1)
    )


def edge_list_lines_of(blocks: DataFrame) -> DataFrame:
    """``line``: ``src<TAB>dst`` per clean edge and ``title<TAB>@@`` per page."""
    d = as_digests(blocks)
    edges = _clean_edges(d).select(F.concat_ws(TAB, "src", "dst").alias("line"))
    markers = _titles(d).select(F.concat(F.col("title"), F.lit(TAB + VERTEX_MARKER)).alias("line"))
    return edges.unionByName(markers)


def adjacency_lines_of(graph: DataFrame) -> DataFrame:
    """``line``: title, a tab, then the links joined by tabs (a lone tab when none)."""
    return graph.select(F.concat(F.col("title"), F.lit(TAB), F.array_join("links", TAB)).alias("line"))


def approx_distinct_linkers_of(blocks: DataFrame, lg_registers: int = 14) -> DataFrame:
    """``(target, linkers)``: HyperLogLog estimate of distinct linking pages per target.

    The sketch of a target with few linkers lists them, so it is small and
    exact; ``2 ** lg_registers`` registers keep the others within about 1%.

    Targets include red links and the empty target; self links are excluded.
    Repeated chunks cannot change a distinct count, so blocks are not
    de-duplicated; each task merges its sketches before the shuffle.
    """
    m = _mentions(as_digests(blocks)).select("src", "dst").where(F.col("src") != F.col("dst"))
    return m.groupBy(F.col("dst").alias("target")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("src", F.lit(lg_registers))).cast("double").alias("linkers")
    )


def top_link_targets_of(blocks: DataFrame, share: float = 0.01) -> DataFrame:
    """``(target, mentions)``: targets drawing at least ``share`` of all mentions.

    Counts per target aggregate map-side first, so each task ships at most one
    row per target; the total M is a single scalar.
    """
    m = _distinct_mentions(as_digests(blocks)).select("dst")
    counts = m.groupBy(F.col("dst").alias("target")).agg(F.count(F.lit(1)).alias("mentions"))
    counts = counts.persist()
    total = counts.agg(F.sum("mentions").alias("m")).first()["m"] or 0
    return counts.where(F.col("mentions") >= F.lit(share * total))


def dump_problems_of(chunks: DataFrame) -> DataFrame:
    """``(dump_file, byte_offset, problem, count)`` of what extraction drops or fails on.

    ``cut_off``: a ``<page>`` whose file ends before its ``</page>``;
    ``no_title``: a block lacking ``<title>`` or ``</title>``; ``empty_body``: a
    block with no ``<text`` ... ``</text>`` span; ``repeated_chunk``: a chunk
    key on several rows, with the row count.
    """
    from pagegraph.functions.text import page_body, page_title
    from pagegraph.sources.dump import cut_off_blocks

    one = F.lit(1).cast("bigint")
    blocks = read_tagged_records(chunks).select(
        *BLOCK_KEY, page_title("record", strict=False).isNull().alias("_untitled"), page_body("record").alias("_body")
    )
    untitled = blocks.where("_untitled").select(*BLOCK_KEY, F.lit("no_title").alias("problem"), one.alias("count"))
    empty = blocks.where(F.col("_body") == "").select(
        *BLOCK_KEY, F.lit("empty_body").alias("problem"), one.alias("count")
    )
    cut = cut_off_blocks(chunks).select(*BLOCK_KEY, F.lit("cut_off").alias("problem"), one.alias("count"))
    repeated = (
        chunks.groupBy(*BLOCK_KEY)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
        .select(*BLOCK_KEY, F.lit("repeated_chunk").alias("problem"), "count")
    )
    return cut.unionByName(untitled).unionByName(empty).unionByName(repeated)


def blocks_of(chunks: DataFrame, distinct: bool = False) -> DataFrame:
    """Page blocks of a chunk table; with ``distinct``, one row per block key."""
    return read_tagged_records(chunks) if distinct else page_blocks(chunks)
