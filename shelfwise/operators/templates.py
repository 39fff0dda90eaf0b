"""Page templates: menus, footers and notices that a host repeats on its pages.

Every page is cut into blocks (see :mod:`shelfwise.functions.blocks`), and each
block is counted over the pages of its host.  What many pages share belongs to the
template, and what is left of a page is its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import blocks as B
from shelfwise.functions.columns import url_host
from shelfwise.operators import extract as X
from shelfwise.sources.storage import checkpoint

#: A block belongs to the template from this many pages on, and this share of its host's pages.
MIN_PAGES, MIN_SHARE = 5, 0.1
BLOCK_FIELDS = [("block", T.LongType()), ("parent", T.LongType()), ("first", T.BooleanType())]


def _current(pages: DataFrame) -> DataFrame:
    return X.latest_pages(pages).select("page_id", "url", url_host(F.col("url")).alias("host"), "html")


def template_blocks(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """(host, block, pages, host_pages, page_id): blocks that at least ``min_pages`` and
    ``min_share`` of a host's current pages have.

    Blocks that only ever stand inside a larger one of these are left out.  ``page_id`` is
    the smallest of the pages with the block.  URLs without a host share a null host, which
    has no templates.  Blocks are counted where they are found before any shuffle, so a host
    with very many pages is one row per task and block."""
    found = X.records(X.run_extractor(_current(pages).where("host IS NOT NULL"), B.page_blocks, BLOCK_FIELDS,
                                      keep=("page_id", "host")))
    counts = checkpoint(found.groupBy("host", "block", "parent").agg(
        F.count_if("first").alias("pages"), F.min("page_id").alias("page_id")))
    hosts = counts.where("block IS NULL").select("host", F.col("pages").alias("host_pages"))
    shared = checkpoint(
        counts.where("block IS NOT NULL").groupBy("host", "block")
        .agg(F.sum("pages").alias("pages"), F.min("page_id").alias("page_id")).where(F.col("pages") >= min_pages)
        .join(hosts, "host").where(F.col("pages") >= min_share * F.col("host_pages")))
    around = shared.select("host", F.col("block").alias("parent"))
    outermost = (counts.join(shared.select("host", "block"), ["host", "block"], "left_semi")
                 .join(around, ["host", "parent"], "left_anti").select("host", "block").distinct())
    return shared.join(outermost, ["host", "block"], "left_semi").select(
        "host", "block", "pages", "host_pages", "page_id")


def page_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """(host, block, element, text, pages, host_pages): the blocks of
    :func:`template_blocks` with their start tag and text, read from one page each."""
    @F.pandas_udf("array<struct<block: bigint, element: string, text: string>>")
    def describe(html: pd.Series, blocks: pd.Series) -> pd.Series:
        return pd.Series([B.describe_blocks(page, set(wanted)) for page, wanted in zip(html, blocks, strict=True)],
                         dtype=object)

    templates = checkpoint(template_blocks(pages, min_pages, min_share))
    samples = templates.groupBy("host", "page_id").agg(F.collect_set("block").alias("blocks"))
    bodies = _current(pages).select("host", "page_id", "html")
    described = (bodies.join(samples, ["host", "page_id"])
                 .select("host", F.inline(describe("html", "blocks"))).dropDuplicates(["host", "block"]))
    return templates.join(described, ["host", "block"]).select(
        "host", "block", "element", "text", "pages", "host_pages")


def _own_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(page_id, url, text, template_chars) of pages with the ``blocks`` to leave out, a few
    pages at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, X.PAGES_AT_ONCE):
            pages, texts, taken = batch.slice(at, X.PAGES_AT_ONCE), [], []
            for html, blocks in zip(pages.column("html").to_pylist(), pages.column("blocks").to_pylist(), strict=True):
                whole = B.text_without(html, ())
                texts.append(B.text_without(html, set(blocks)) if blocks else whole)
                taken.append(len(whole) - len(texts[-1]))
            yield pa.RecordBatch.from_arrays(
                [pages.column("page_id"), pages.column("url"), pa.array(texts, pa.string()), pa.array(taken, pa.int64())],
                ["page_id", "url", "text", "template_chars"])


def page_texts(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = 0.5) -> DataFrame:
    """(page_id, url, text, template_chars): the own text of every current page, without the
    templates of its host, and how many characters they took.

    The share asked for is higher than for a report, because short facts, such as that a
    vehicle is new, are on many pages as well.

    A host's templates go to its pages as one list.  As each is on ``min_share`` of the
    pages, there are at most 1 / ``min_share`` times as many as a page has blocks."""
    # Stored, so that adaptive execution can split a host with very many pages.
    known = checkpoint(template_blocks(pages, min_pages, min_share).groupBy("host").agg(
        F.collect_set("block").alias("blocks")))
    current = _current(pages).join(known, "host", "left")
    schema = T.StructType([*current.select("page_id", "url").schema, T.StructField("text", T.StringType()),
                           T.StructField("template_chars", T.LongType())])
    return current.select("page_id", "url", "html", "blocks").mapInArrow(_own_texts, schema)
