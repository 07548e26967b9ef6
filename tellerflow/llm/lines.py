"""Dropping lines that a site repeats on many of its pages.

Menus, notices and footers come back on page after page of one site, while a
line that matters seldom does.  Frequency is therefore judged within a site:
the pages that hold a line, divided by all pages of the site.  Copies of a page are
one page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm.common import documents, key_of, materialized, text_of

#: Line ids that may be sent to every executor at once (8 MB); above that, the join shuffles.
BROADCAST_LINES = 1_000_000


def _line_id(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _near_copies(held: DataFrame) -> DataFrame:
    """``site``, ``page`` and ``group`` for each page that is a near copy of others on its site.

    Pages meet at the longest line that they share with any other.  Of those that meet there,
    most hold the lines of a copied text; a page is a copy if three quarters of its letters
    stand in such lines.  Copies that lack the longest line meet at another line of the same
    text, which leads them to the same group.
    """
    repeated = held.groupBy("site", "line").agg(F.count("*").alias("pages")).where("pages > 1").drop("pages")
    met = materialized(held.join(repeated, ["site", "line"]).groupBy("site", "page", "letters")
                       .agg(F.collect_list(F.struct("length", "line")).alias("lines"))
                       .withColumn("anchor", F.array_max("lines")))
    lines = met.select("site", "page", "letters", "anchor", F.inline("lines"))
    sizes = met.groupBy("site", "anchor").agg(F.count("*").alias("pages")).where("pages > 1")
    common = materialized(lines.groupBy("site", "anchor", "line").agg(F.count("*").alias("holding"))
                          .join(sizes, ["site", "anchor"]).where("2 * holding > pages").select("site", "anchor", "line"))
    copies = materialized(lines.join(common, ["site", "anchor", "line"]).groupBy("site", "page", "letters", "anchor")
                          .agg(F.sum("length").alias("shared")).where("4 * shared >= 3 * letters")
                          .select("site", "page", "anchor"))
    groups = (common.join(copies.select("site", "anchor").distinct(), ["site", "anchor"])
              .groupBy("site", "line").agg(F.max("anchor").alias("group")))
    return (copies.withColumn("line", F.col("anchor.line")).join(groups, ["site", "line"])
            .select("site", "page", F.col("group.line").alias("group")))


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text",
                      max_ratio: float = 0.02, min_pages: int = 5) -> DataFrame:
    """Per site, the ids of lines on more than ``max_ratio`` of its pages and on ``min_pages`` or more.

    Copies and near copies of a page count as one page, or a text that is copied often would
    lose all its lines.  A site's list cannot outgrow the mean number of lines on its pages
    divided by ``max_ratio``.
    """
    full = F.filter(F.split(text_of(text), "\n"), lambda x: F.btrim(x, F.lit(" \t\r")) != "")
    lines = F.array_distinct(F.transform(full, lambda x: F.struct(
        F.char_length(F.btrim(x, F.lit(" \t\r"))).alias("length"), _line_id(x).alias("line"))))
    pages = materialized(docs.select(key_of(site).alias("site"), lines.alias("lines"))
                         .withColumn("page", F.xxhash64("lines")).dropDuplicates(["site", "page"]))
    letters = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["length"])
    held = pages.select("site", "page", letters.alias("letters"), F.inline("lines"))
    pages = materialized(pages.join(_near_copies(held), ["site", "page"], "left")
                         .select("site", "lines", F.coalesce("group", "page").alias("page")))
    holding = (pages.select("site", "page", F.inline("lines")).select("site", "page", "line").distinct()
               .groupBy("site", "line").agg(F.count("*").alias("pages"))
               .where(F.col("pages") >= min_pages))
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("all_pages"))
    return (holding.join(totals, "site").where(F.col("pages") > max_ratio * F.col("all_pages"))
            .groupBy("site").agg(F.collect_set("line").alias("boilerplate")))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text",
                     max_ratio: float = 0.02, min_pages: int = 5) -> DataFrame:
    """All documents, their texts without the boilerplate of their site, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without outer spaces; blank lines always stay.  A document that loses
    every line keeps an empty text, a null text stays null, and documents without a site are
    judged as one site.  ``n_lines`` and ``n_dropped`` replace input columns of those names.
    """
    docs = docs.drop("n_lines", "n_dropped")
    listed = materialized(boilerplate_lines(docs, site, text, max_ratio, min_pages))
    size = listed.agg(F.sum(F.size("boilerplate") + 1)).first()[0] or 0
    listed = listed.select(F.col("site").alias("__site"), F.col("boilerplate").alias("__boilerplate"))
    if size <= BROADCAST_LINES:
        listed = F.broadcast(listed)
    lines = F.split(text_of(text), "\n")
    stays = F.filter(lines, lambda x: ~F.array_contains("__boilerplate", _line_id(x)))
    marked = (docs.withColumn("__site", key_of(site)).join(listed, "__site", "left")
              .withColumn("__stays", F.when(F.col("__boilerplate").isNotNull(), stays).otherwise(lines)))
    dropped = F.size(lines) - F.size("__stays")
    return (marked.withColumns({"n_lines": F.size(lines), "n_dropped": dropped})
            .withColumn(text, F.when(F.col("n_dropped") > 0, F.array_join("__stays", "\n")).otherwise(F.col(text)))
            .select(*docs.columns, "n_lines", "n_dropped"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that its source repeats taken out."""
    return (drop_boilerplate(documents(spark, data_dir))
            .select("doc_id", "source", "text", "n_lines", "n_dropped"))
