"""Drop boilerplate lines: menus, notices and footers that fill a site's pages.

A line is boilerplate on a site when the share of the site's pages that
contain it is above a limit.  Pages with the same lines count as one, so that
a page is not taken for boilerplate because it was copied.  Everything is
built-in column functions.

Lines are added up in each task before their rows are shuffled, so a large
site's common line arrives as one row per task.  However large a site
is, only (lines per page) / (limit) of its lines can be above the limit, so
each site's boilerplate fits one short array, which is joined to its pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.sources.scratch import checkpoint_root

RATIO = 0.05
#: Boilerplate lines of all sites (8 bytes each) up to which every task gets them.
BROADCAST_LINES = 2_000_000
BLOCK_TAGS = "p|div|li|ul|ol|h[1-6]|tr|table|br|hr|nav|header|footer|article|section|title|head|body|form|blockquote|pre"


def host(url: Column) -> Column:
    """The host of a URL in lower case, without ``www.``, user and port; null if it has none."""
    name = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/:?#]+)", 1)
    return F.when(name != "", name)


def html_text(html: Column) -> Column:
    """The readable text of a page; block elements end a line, line feeds in the source are spaces."""
    text = F.regexp_replace(html, r"(?s)<(?:[sS](?:[cC][rR][iI][pP][tT]\b.*?</[sS][cC][rR][iI][pP][tT]|[tT][yY][lL][eE]\b.*?</[sS][tT][yY][lL][eE])\s*>|!--.*?-->)", "")
    text = F.regexp_replace(text, r"[\r\n]+", " ")
    text = F.regexp_replace(text, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*+>", "\n")
    return F.regexp_replace(text, r"<[^>]*+>", "")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """Lines that differ only in case and outer space are the same; 0 stands for a blank one."""
    plain = F.lower(F.trim(line))
    return F.when(plain == "", F.lit(0).cast("long")).otherwise(F.xxhash64(plain))


def frequent_lines(pages: DataFrame, site: str, text: str, ratio: float) -> DataFrame:
    """For each site with any: ``site`` and ``common``, the keys of lines on two or more, and more than ``ratio``, of its different pages."""
    rows = pages.where(F.col(site).isNotNull()).select(F.col(site).alias("site"), F.array_distinct(F.transform(_lines(F.col(text)), _key)).alias("keys")).distinct()
    counted = rows.select("site", F.explode(F.array_remove("keys", 0)).alias("key")).groupBy("site", "key").count()
    pages_of = rows.groupBy("site").agg(F.count("*").alias("pages"))
    common = counted.where(F.col("count") >= 2).join(pages_of, "site").where(F.col("count") > ratio * F.col("pages"))
    return common.groupBy("site").agg(F.collect_list("key").alias("common"))


def without_boilerplate(pages: DataFrame, site: str, *, text: str = "text", ratio: float = RATIO) -> DataFrame:
    """Take each site's boilerplate lines out of its pages' texts.

    Returns the rows and columns of ``pages`` with ``text`` changed and
    ``lines_dropped`` (int) added, which replaces a column of that name.  A
    line goes if two or more pages of its ``site``, and more than ``ratio`` of
    them, contain it; blank lines stay.  Pages of a site with the same lines
    count as one page.  Pages without a site keep their text; null texts stay
    null.
    """
    pages = pages.drop("lines_dropped")
    names = pages.columns
    checkpoint_root(pages.sparkSession)
    common = frequent_lines(pages, site, text, ratio).withColumnRenamed("site", "__site").checkpoint()
    # A large site's pages need not meet in one place while the lists are small;
    # beyond that, a plain stored side leaves Spark free to split them.
    if (common.agg(F.sum(F.size("common"))).first()[0] or 0) <= BROADCAST_LINES:
        common = F.broadcast(common)
    rows = pages.join(common, F.col(site) == F.col("__site"), "left")
    lines = _lines(F.col(text))
    kept = F.filter(lines, lambda x: ~F.array_contains("common", _key(x)))
    rows = rows.withColumn("__kept", F.when(F.col("common").isNotNull() & F.col(text).isNotNull(), kept))
    changed = F.size("__kept") < F.size(lines)
    columns = [F.when(changed, F.array_join("__kept", "\n")).otherwise(F.col(n)).alias(n) if n == text else F.col(n) for n in names]
    return rows.select(*columns, F.when(changed, F.size(lines) - F.size("__kept")).otherwise(0).alias("lines_dropped"))
