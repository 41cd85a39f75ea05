"""Main text of web pages, by a style tree of every site.

Pages of one host are laid over one another: elements with the same path of tags and classes are
one node of the site's tree. Two entropies tell how much a node matters. A branch whose children
look different from page to page holds written content, one that always looks the same is part of
the template. A text that most pages have at the same node is template, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.llm.page_tree import Block, read_page
from carril.llm.text import text_chunks
from carril.session import cut_lineage

_BLOCKS = "array<struct<text: string, node: long, branch: long, form: long, in_article: boolean>>"
_KINDS = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]


def extract_main_text(pages: DataFrame, least_importance: float = 0.1, least_pages: int = 10) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and its length ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Blocks of text follow on one another in page
    order, joined by one space. Menus, adverts, comments and the like go by their markup, and blocks
    whose importance on their site is below ``least_importance`` go too: a text at a node that n of m
    pages have is worth ``1 - ln n / ln m``. In a declared article a block also counts as much as the
    branch it stands in, so that copied articles aren't taken for template. Nodes on fewer than
    ``least_pages`` pages are always kept.

    A NULL, empty or textless page gives an empty text. Pages without a host are judged by their
    markup alone. A page listed twice counts twice and gives two rows.
    """
    read = cut_lineage(
        pages.select(F.col("page_id"), F.col("url"), F.col("html")).mapInArrow(
            _read_pages, f"page_id {dict(pages.dtypes)['page_id']}, url string, blocks {_BLOCKS}")
        .withColumn("page", F.monotonically_increasing_id())
        .withColumn("host", F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))), "pages")
    template = cut_lineage(_template_blocks(read, least_importance, least_pages), "template")
    text = F.when(F.col("places").isNull(), F.array_join("blocks.text", " ")).otherwise(F.array_join(
        F.filter("blocks.text", lambda _, place: ~F.array_contains("places", place)), " "))
    return (read.join(template, "page", "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_chunks(batch, "html"):
            found = [read_page(html) for html in texts.to_pylist()]
            ends = [0]
            for blocks in found:
                ends.append(ends[-1] + len(blocks))
            columns = list(zip(*chain.from_iterable(found), strict=True)) or [()] * len(_KINDS)
            flat = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, _KINDS, strict=True)], Block._fields)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                ["page_id", "url", "blocks"])


def _template_blocks(read: DataFrame, least_importance: float, least_pages: int) -> DataFrame:
    """Places of the blocks of each ``page`` that belong to its site's template."""
    sites = read.where("host <> ''")

    def counted(*fields: str) -> DataFrame:
        """On how many pages each combination of the fields occurs."""
        parts = F.transform("blocks", lambda b: F.struct(*[
            (F.xxhash64(b["text"]) if field == "content" else b[field]).alias(field) for field in fields]))
        return (sites.select("host", F.explode(F.array_distinct(parts)).alias("b")).select("host", "b.*")
                .groupBy("host", *fields).agg(F.count("*").alias("n")))

    node_pages = counted("node").where(F.col("n") >= least_pages).withColumnRenamed("n", "pages")
    # entropy of a branch's looks over its pages, as a share of the highest possible
    looks = (counted("branch", "form").groupBy("host", "branch")
             .agg(F.sum("n").alias("m"), F.sum(F.col("n") * F.ln("n")).alias("same"))
             .select("host", "branch", F.when(F.col("m") > 1, 1 - F.col("same") / F.col("m") / F.ln("m")).otherwise(1.0).alias("variety")))
    contents = counted("node", "branch", "in_article", "content").where(F.col("n") >= least_pages ** (1 - least_importance))
    common = (contents.join(node_pages, ["host", "node"])
              .where(1 - F.ln("n") / F.ln("pages") < least_importance)
              .join(looks, ["host", "branch"])
              .where(~F.col("in_article") | (F.col("variety") < least_importance))
              .select("host", "node", "content"))
    blocks = sites.select("page", "host", F.posexplode("blocks").alias("place", "b")).select(
        "page", "host", "place", F.col("b.node").alias("node"), F.xxhash64("b.text").alias("content"))
    return (blocks.join(common, ["host", "node", "content"], "left_semi")
            .groupBy("page").agg(F.collect_set("place").alias("places")))
