"""Drop lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitrelay.session import cut_lineage


def host_of(url: Column) -> Column:
    """Lower-case host name without port; empty if there is none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def html_lines(html: Column) -> Column:
    """Visible text of a page, one line per block element."""
    text = F.regexp_replace(html, r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, r"\s+", " ")
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|li|ul|ol|br|tr|table|h[1-6]|nav|article|section|header|footer|body)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for name, character in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("nbsp", " "), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{name};"), F.lit(character))
    return F.trim(F.regexp_replace(text, r" *\n[ \n]*", "\n"), F.lit(" \n"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_site_lines(pages: DataFrame, site: str, max_ratio: float = 0.1, min_pages: int = 3) -> DataFrame:
    """Remove from ``text`` each line found on more than ``max_ratio`` of its site's pages.

    A line must also be on ``min_pages`` pages: on a small site one or two pages
    are already over the ratio, but don't show that the site repeats the line.
    Lines are compared without outer spaces; a line counts once per page.  Other
    columns stay as they are; ``text`` is unchanged where nothing is dropped, and
    NULL stays NULL.  Pages without a site form one site.

    Counts are summed before they are shuffled, line by line, so a large site
    spreads over all tasks.  A site's list of dropped lines is short by its
    definition: no longer than its mean lines per page over ``max_ratio``.
    """
    name = F.coalesce(F.col(site).cast("string"), F.lit(""))
    lines = F.filter(F.array_distinct(F.transform(F.split("text", "\n"), lambda line: F.when(
        F.trim(line) != "", _line_key(line)))), lambda line: line.isNotNull())
    counts = (pages.select(name.alias("site"), F.explode(lines).alias("line"))
              .groupBy("site", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages))
    totals = pages.groupBy(name.alias("site")).agg(F.count("*").alias("total"))
    common = cut_lineage(counts.join(totals, "site").where(F.col("pages") > max_ratio * F.col("total"))
                         .groupBy("site").agg(F.collect_list("line").alias("common")), "lines")
    text = F.col("page.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("common", _line_key(line))), "\n")
    shown = F.when(F.col("common").isNull(), text).otherwise(kept)
    return (pages.select(F.struct("*").alias("page"), name.alias("site")).join(common, "site", "left")
            .select(*[(shown if column == "text" else F.col("page")[column]).alias(column) for column in pages.columns]))
