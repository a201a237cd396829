"""Link extraction from HTML directory listings, as regex expressions in the JVM.

Comments and script blocks are removed first, since they may hold fake
anchors.  Each ``<a ...>`` tag with an ``href`` (any case, double, single or
no quotes) yields one value in document order; anchors without an href yield
nothing.  The pattern runs inside whole-stage code generation, no parser per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMENT = r"(?s)<!--.*?-->"
SCRIPT = r"(?is)<script\b.*?</script\s*>"
HREF = r"""(?is)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""

# Character entities decoded in href values; '&amp;' is decoded last.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def strip_markup_noise(html: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(html, COMMENT, ""), SCRIPT, "")


def unquote_href(v: Column) -> Column:
    """Strip the surrounding quotes of a quoted attribute value."""
    q = F.substring(v, 1, 1)
    return F.when(q.isin('"', "'"), v.substr(F.lit(2), F.length(v) - 2)).otherwise(v)


def decode_entities(v: Column) -> Column:
    for ent, ch in ENTITIES:
        v = F.replace(v, F.lit(ent), F.lit(ch))
    return v


def extract_hrefs(pages: DataFrame, keys: list[str], html: str = "html") -> DataFrame:
    """One row per href of every page, numbered ``pos`` from 0 in document order."""
    raw = F.regexp_extract_all(strip_markup_noise(F.col(html)), F.lit(HREF), 1)
    exploded = pages.select(*keys, F.posexplode(raw).alias("pos", "_href_raw"))
    return exploded.select(
        *keys, F.col("pos").cast("bigint").alias("pos"), decode_entities(unquote_href(F.col("_href_raw"))).alias("href")
    )


def drop_navigation(links: DataFrame, href: str = "href") -> DataFrame:
    """Drop sort links ('?...') and parent or absolute-path links ('/...')."""
    return links.filter(~F.col(href).rlike(r"^[?/]"))
