"""Keeping the link graph current while dump chunks stream in.

Chunk files ``(dump_file, byte_offset, ingested_at, xml)`` land in a folder;
a Structured Streaming query picks them up in micro-batches and maintains a
store of four folders under ``store_dir``:

* ``pages/batch=N/bucket=B`` -- one narrow row per distinct page block
  ``(dump_file, byte_offset, title, dsts)``: its normalized title and the
  normalized targets of all its link mentions, in the bucket of its title.
  Page texts are never kept.
* ``links/batch=N`` -- the graph's links ``(title, dst)`` that batch N completed,
  as their page or their target arrived in it.
* ``waiting/batch=N/bucket=B`` -- links ``(title, dst)`` of batch N to pages that had
  not arrived, in the bucket of their target: a new page finds its linkers there.
* ``chunks/batch=N`` -- the place of every chunk and, for the rare ones that a
  page block crosses (headers, footers, blocks cut across chunks), the text it
  needs.  Such blocks are few, and a chunk that is still to come can change them,
  so they are put together when the graph is read.

Exactly once: block digests are de-duplicated by the streaming engine on
their block key (a re-delivered chunk yields the same keys and is dropped;
the state holds keys only), and every batch writes only folders named by its
batch id with overwrite, so a batch re-run after a failure replaces its own
output.  Offsets and dedup state live in ``<store_dir>/_checkpoint``, which
must be on the shared file system.

Late chunks need no watermark: a page that arrives late turns the links that
wait for it into edges.  Every link is written once when it arrives and at most
once more when its target does, whatever the number of batches.  A batch reads
only the buckets of the titles it touches, so a small batch does not read the
whole store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagegraph.functions.text import let, link_markups, link_target, normalize_title, page_body, page_title
from pagegraph.operators.dump_graph import wanted_targets
from pagegraph.sources.dump import _complete_blocks, _stitch_spanning, boundary_of

#: Parts of the store that a title can be in.
BUCKETS = 64
PAGE_SCHEMA = "dump_file string, byte_offset bigint, title string, dsts array<string>"
LINK = ["title", "dst"]
LINK_SCHEMA = "title string, dst string"
CHUNK_SCHEMA = "dump_file string, byte_offset bigint, ingested_at timestamp, xml string"


def block_digests(blocks: DataFrame) -> DataFrame:
    """``(dump_file, byte_offset, title, dsts)`` of page blocks ``(dump_file, byte_offset, record)``."""
    targets = lambda record: F.transform(
        F.filter(link_markups(page_body(record)), lambda x: x != ""), lambda x: normalize_title(link_target(x))
    )
    digest = lambda record: F.struct(normalize_title(page_title(record)).alias("title"), targets(record).alias("dsts"))
    return blocks.select("dump_file", "byte_offset", let(F.col("record"), digest).alias("_digest")).select(
        "dump_file", "byte_offset", "_digest.*"
    )


def _stream_rows(chunks: DataFrame) -> DataFrame:
    """Digest rows of the blocks inside each chunk, and one row per chunk, in one stream."""
    base = chunks.select("dump_file", "byte_offset", "xml")
    digests = block_digests(_complete_blocks(base, "xml", "byte_offset")).select(
        F.lit("block").alias("kind"),
        "dump_file",
        "byte_offset",
        "title",
        "dsts",
        F.lit(None).cast("bigint").alias("next_offset"),
        F.lit(None).cast("string").alias("carry"),
        F.lit(None).cast("bigint").alias("carry_offset"),
        F.lit(None).cast("string").alias("piece"),
        F.lit(None).cast("boolean").alias("whole"),
    )
    boundary = boundary_of(F.col("xml"), F.col("byte_offset")).alias("_boundary")
    places = base.select("dump_file", "byte_offset", boundary).select("dump_file", "byte_offset", "_boundary.*").select(
        F.lit("chunk").alias("kind"),
        "dump_file",
        "byte_offset",
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("array<string>").alias("dsts"),
        "next_offset",
        "carry",
        "carry_offset",
        "piece",
        "whole",
    )
    return digests.unionByName(places)


def current_graph(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(title, links)``: every page seen so far with its ascending, distinct links to others."""
    titles, links = _titles_and_links(spark, store_dir)
    # A page without links has only its own row, whose null is not collected.
    rows = links.unionByName(titles.withColumn("dst", F.lit(None).cast("string")))
    return rows.groupBy("title").agg(F.sort_array(F.collect_set("dst")).alias("links"))


def _bucket(title: str) -> Column:
    return F.pmod(F.xxhash64(title), F.lit(BUCKETS)).cast("int")


def _stored(
    spark: SparkSession, store_dir: str, name: str, schema: str, keys: DataFrame | None = None, batches: str = "true"
) -> DataFrame:
    """Rows of an indexed folder; with ``keys`` (``title``), only of the buckets that those can be in."""
    rows = spark.read.schema(f"{schema}, batch int, bucket int").parquet(f"{store_dir}/{name}").where(batches)
    if keys is not None:
        # At most BUCKETS numbers.
        rows = rows.where(F.col("bucket").isin([r[0] for r in keys.select(_bucket("title")).distinct().collect()]))
    return rows.drop("batch", "bucket")


def _write_index(df: DataFrame, key: str, path: str) -> None:
    df.withColumn("bucket", _bucket(key)).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)


def all_digests(spark: SparkSession, store_dir: str) -> DataFrame:
    """Digests of every distinct block seen so far, stitched ones included."""
    return _stored(spark, store_dir, "pages", PAGE_SCHEMA).unionByName(_stitched_digests(spark, store_dir))


def _stitched_digests(spark: SparkSession, store_dir: str) -> DataFrame:
    # Every batch writes its chunks, if only an empty file, before anything reads them.
    chunks = spark.read.parquet(f"{store_dir}/chunks").drop("batch").dropDuplicates(["dump_file", "byte_offset"])
    crossed = chunks.where("carry IS NOT NULL OR piece IS NOT NULL")
    blocks, _ = _stitch_spanning(crossed, spark, chunks.select("dump_file", "byte_offset"))
    if blocks is None:
        return spark.createDataFrame([], PAGE_SCHEMA)
    return block_digests(blocks).dropDuplicates(["dump_file", "byte_offset"])


def _links(digests: DataFrame) -> DataFrame:
    """``(title, dst)``: the other titles that each block mentions, once for each block."""
    return digests.select("title", F.explode(F.array_distinct("dsts")).alias("dst")).where("dst != title")


def _to_pages(links: DataFrame, titles: DataFrame) -> DataFrame:
    return links.join(titles.select(F.col("title").alias("dst")), "dst", "left_semi").select("title", "dst")


def _titles_and_links(spark: SparkSession, store_dir: str) -> tuple[DataFrame, DataFrame]:
    """``title`` of all pages and ``(title, dst)`` of all links between them; both can repeat."""
    titles = _stored(spark, store_dir, "pages", PAGE_SCHEMA).select("title")
    links = spark.read.schema(f"{LINK_SCHEMA}, batch int").parquet(f"{store_dir}/links").drop("batch")
    cut = _stitched_digests(spark, store_dir).persist()
    if cut.isEmpty():
        return titles, links
    own, cut_titles = _links(cut), cut.select("title")
    known = _stored(spark, store_dir, "pages", PAGE_SCHEMA, own.select(F.col("dst").alias("title"))).select("title")
    waiting = _stored(spark, store_dir, "waiting", LINK_SCHEMA, cut_titles)
    links = links.unionByName(_to_pages(own, known.unionByName(cut_titles))).unionByName(_to_pages(waiting, cut_titles))
    return titles.unionByName(cut_titles), links


def _update_links(spark: SparkSession, store_dir: str, batch_id: int) -> None:
    """Write the links that the stored pages of a batch complete, and those that wait for their target."""
    arrived = _stored(spark, store_dir, "pages", PAGE_SCHEMA, batches=f"batch = {batch_id}")
    links = _links(arrived)
    known = _stored(spark, store_dir, "pages", PAGE_SCHEMA, links.select(F.col("dst").alias("title")))
    known = known.select(F.col("title").alias("dst")).distinct().withColumn("known", F.lit(True))
    links = links.join(known, "dst", "left").persist()
    _write_index(links.where("known IS NULL").select(*LINK), "dst", f"{store_dir}/waiting/batch={batch_id}")
    earlier = _stored(spark, store_dir, "waiting", LINK_SCHEMA, arrived, batches=f"batch < {batch_id}")
    complete = links.where("known").select(*LINK).unionByName(_to_pages(earlier, arrived))
    complete.write.mode("overwrite").parquet(f"{store_dir}/links/batch={batch_id}")
    links.unpersist()


def _apply_batch(spark: SparkSession, store_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            blocks = batch.where(F.col("kind") == "block").select("dump_file", "byte_offset", "title", "dsts")
            chunks = batch.where(F.col("kind") == "chunk").select(
                "dump_file", "byte_offset", "next_offset", "carry", "carry_offset", "piece", "whole"
            )
            _write_index(blocks, "title", f"{store_dir}/pages/batch={batch_id}")
            chunks.write.mode("overwrite").parquet(f"{store_dir}/chunks/batch={batch_id}")
        finally:
            batch.unpersist()
        # The session of a stateful stream plans without adaptive execution; the caller's reads what was stored.
        _update_links(spark, store_dir, batch_id)

    return apply


def start_dump_stream(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    *,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from the chunk files in ``landing_dir`` into ``store_dir``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    chunks = (
        spark.readStream.schema(CHUNK_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    )
    rows = _stream_rows(chunks).dropDuplicates(["kind", "dump_file", "byte_offset"])
    writer = rows.writeStream.foreachBatch(_apply_batch(spark, store_dir)).option(
        "checkpointLocation", f"{store_dir}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_dump_stream(spark: SparkSession, landing_dir: str, store_dir: str, files_per_batch: int = 1) -> None:
    """Process every chunk file present in ``landing_dir`` and wait for the stream to stop."""
    query = start_dump_stream(spark, landing_dir, store_dir, files_per_batch=files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streamed_in_link_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(title, in_links)`` of the current graph: distinct other pages linking to each page."""
    titles, links = _titles_and_links(spark, store_dir)
    rows = links.distinct().select(F.col("dst").alias("title"), F.lit(1).alias("n"))
    return rows.unionByName(titles.withColumn("n", F.lit(0))).groupBy("title").agg(F.sum("n").alias("in_links"))


def streamed_wanted_pages(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(target, linking_pages, mentions)`` of red links over all blocks seen so far."""
    digests = all_digests(spark, store_dir)
    titles = digests.select(F.col("title").alias("dst")).distinct()
    m = digests.select(F.col("title").alias("src"), F.explode("dsts").alias("dst")).where(
        F.col("src") != F.col("dst")
    )
    return wanted_targets(m, titles)
