"""Drop the lines that a site repeats on many of its pages.

For each host, the number of pages with a line is divided by the host's number of pages.
Lines above a ratio are boilerplate and go from that host's texts only. Exact copies of a
page count as one page, so a page that was captured often keeps its lines. On request, so do
near copies: otherwise a large group of them would lose the lines that its members share.

Lines are compared by a 64-bit hash of their text without surrounding white space. Blank
lines are never dropped. A null text stays null; pages without a host form a site of their
own. Every row comes back, with all its columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.jaccard import similar_documents
from tributary.session import fresh_path, read_table

#: A line is boilerplate on more than this share of a host's pages.
RATIO = 0.1
#: The share decides from two different pages on; a host's only page keeps its lines.
LEAST_PAGES = 2
#: What doesn't count at either end of a line, as it stands in SQL text.
WHITE_SPACE = r" \t\r\u000B\u000C"


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str,
    text: str = "text",
    ratio: float = RATIO,
    least_pages: int = LEAST_PAGES,
    near_copies: bool = False,
) -> DataFrame:
    """``pages`` with the boilerplate lines taken out of ``text``.

    With ``near_copies``, each group of similar texts counts as one page.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")
    bare = f"btrim(x, '{WHITE_SPACE}')"
    site = (F.col(host) if isinstance(host, str) else host).alias("site")
    keyed = pages.select(row, site, F.xxhash64(text).alias("page"))
    line_hashes = f"transform(split(row.`{text}`, '\n'), x -> if({bare} = '', NULL, xxhash64({bare})))"
    lines = keyed.select("site", "page", F.explode(F.array_distinct(F.array_compact(F.expr(line_hashes)))).alias("line"))

    # one row per page and line first, so that copies count once; both steps combine before their shuffle
    with_line, on_site = lines.distinct(), keyed.select("site", "page").distinct()
    if near_copies:
        similar = similar_documents(keyed.select(F.col("page").alias("doc_id"), F.col(f"row.`{text}`").alias("text")))
        groups = similar.select(F.col("doc_id").alias("page"), F.col("component_id").alias("group")).distinct()
        with_line = with_line.join(groups, "page").select("site", F.col("group").alias("page"), "line").distinct()
        on_site = on_site.join(groups, "page").select("site", F.col("group").alias("page")).distinct()
    counted = with_line.groupBy("site", "line").agg(F.count("*").alias("n"))
    totals = on_site.groupBy("site").agg(F.count("*").alias("total"))
    frequent = counted.where(F.col("n") >= least_pages)
    boilerplate = frequent.join(totals, frequent["site"].eqNullSafe(totals["site"])).where(F.col("n") > ratio * F.col("total"))
    boilerplate = boilerplate.select(frequent["site"].alias("_site"), F.col("line").alias("_line"))

    same_line = (F.col("line") == F.col("_line")) & F.col("site").eqNullSafe(F.col("_site"))
    dropped = lines.join(boilerplate, same_line).groupBy("site", "page").agg(F.collect_set("line").alias("dropped"))
    dropped = dropped.select(F.col("site").alias("_site"), F.col("page").alias("_page"), "dropped")
    same_page = (F.col("page") == F.col("_page")) & F.col("site").eqNullSafe(F.col("_site"))
    kept = f"array_join(filter(split(row.`{text}`, '\n'), x -> NOT array_contains(dropped, xxhash64({bare}))), '\n')"
    cleaned = F.when(F.col("dropped").isNull(), F.col(f"row.`{text}`")).otherwise(F.expr(kept))
    return keyed.join(dropped, same_page, "left").select(
        *[cleaned.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in pages.columns]
    )


def visible_text(html: str = "html") -> Column:
    """The text of a page, a line for each block element, without scripts, styles, comments and tags."""
    shown = F.regexp_replace(html, r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->", " ")
    blocks = "address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
    text = F.regexp_replace(F.regexp_replace(shown, rf"(?i)</?(?:{blocks})\b[^>]*>", "\n"), r"<[^>]*>", "")
    for name, char in (("nbsp", " "), ("lt", "<"), ("gt", ">"), ("quot", '"'), ("#39", "'"), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{name};"), F.lit(char))
    return F.regexp_replace(text, r"[ \t\r]*\n\s*", "\n")


def page_host(url: str = "url") -> Column:
    """The host of an address in lower case; null if there is none."""
    return F.lower(F.try_parse_url(F.col(url), F.lit("HOST")))


def site_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every web page without its site's boilerplate, and how many lines that took away."""
    path = fresh_path(spark, "page-texts")
    pages = read_table(spark, data_dir, "pages").select("page_id", page_host().alias("host"), visible_text().alias("text"))
    pages.write.parquet(path)  # lines are read several times, and taking text out of HTML costs most
    pages = spark.read.parquet(path)
    size = "size(filter(split({}, '\n'), x -> trim(x) <> ''))"
    counted = pages.withColumn("n_lines", F.expr(size.format("text")))
    return drop_boilerplate(counted, "host").withColumn("n_dropped", F.expr(f"n_lines - {size.format('text')}"))
