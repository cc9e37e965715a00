"""The job-board feed as landed: pages of JSON elements, one row per element.

A fetched page is only trusted whole: if any of its bodies fails to parse, the page is
treated like a failed download and gives no elements at all. From readable pages the
feed keeps JSON objects that carry a ``position`` key, whatever its value.

Scale: the readability test needs the set of bad pages, which is tiny next to the feed
(a page key is a few dozen bytes). It is computed once, checkpointed to the shared
folder, and counted; up to :data:`MAX_BROADCAST_PAGES` pages it is broadcast, so the
element rows (with their text) are filtered where they are scanned and never shuffled.
Beyond that bound the anti-join falls back to a shuffle join on the page key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.functions import json as J
from skillpulse.sources.tables import broadcast_if_small

# Largest set of unreadable pages sent whole to every task (about 50 MB of keys).
MAX_BROADCAST_PAGES = 1_000_000

PAGE_KEY = ["snapshot", "page"]
ELEMENT_KEY = ["snapshot", "page", "pos"]


def page_elements(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Downloaded pages as feed elements, and the pages that can't be read.

    A page is readable if its request succeeded (status 200 to 299) and its content is one JSON
    array. Elements come parsed, with the page's snapshot and day and their 0-based place.
    ``page`` counts from the first page of the fetch.
    """
    first = broadcast_if_small(pages.groupBy("snapshot").agg(F.min("page_id").alias("_first")), MAX_BROADCAST_PAGES)
    parsed = J.with_parsed(pages, "content", "doc").join(first, "snapshot").select(
        "page_id", "snapshot", (F.col("page_id") - F.col("_first")).cast("int").alias("page"), "day", "status",
        F.when(F.col("status").between(200, 299), J.as_variant_array(F.col("doc"))).alias("elements"))
    unreadable = parsed.where("elements is null").select("page_id", "snapshot", "page", "day", "status")
    element = F.coalesce("element", F.parse_json(F.lit("null")))
    elements = parsed.select("snapshot", "page", "day", F.posexplode("elements").alias("pos", "element"))
    return elements.select("snapshot", "page", F.col("pos").cast("bigint").alias("pos"), "day", element.alias("element"), F.to_json(element).alias("body")), unreadable


def read_feed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed pages as raw files, one JSON array per file, in the feed-items layout.

    A file is named ``<snapshot>[-<page>].json`` with the snapshot ``YYYY-MM-DDTHHMMSSZ``.
    Each array element becomes one row with its 0-based position; its body is the
    element's JSON text. A file that does not parse gives one row holding the raw text,
    so it shows as an unreadable page downstream; a document that parses but is not an
    array, or an empty array, gives no rows.
    """
    files = spark.read.option("wholetext", "true").text(path).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(?:\.[^.]*)?$", 1).alias("name"),
        F.col("value").alias("text"),
    )
    doc = F.col("doc")
    parts = J.with_parsed(files, "text", "doc").select(
        F.regexp_extract("name", r"^(.*?)(?:-([0-9]+))?$", 1).alias("snapshot"),
        F.coalesce(F.regexp_extract("name", r"-([0-9]+)$", 1).try_cast("int"), F.lit(0))
        .alias("page"),
        "text",
        doc.isNull().alias("unreadable"),
        J.as_variant_array(doc).alias("elements"),
    )
    fetched = F.to_timestamp("snapshot", "yyyy-MM-dd'T'HHmmss'Z'")
    rows = parts.select(
        "snapshot", "page", "text", "unreadable",
        F.posexplode_outer("elements").alias("pos", "element"),
    ).where(F.col("element").isNotNull() | F.col("unreadable"))
    return rows.select(
        "snapshot",
        "page",
        F.coalesce(F.col("pos"), F.lit(0)).cast("bigint").alias("pos"),
        F.to_date(fetched).alias("day"),
        fetched.alias("fetched_at"),
        fetched.alias("landed_at"),
        F.when(F.col("unreadable"), F.col("text")).otherwise(F.to_json("element")).alias("body"),
    )


def with_elements(items: DataFrame) -> DataFrame:
    """Add the parsed body as a VARIANT column ``element`` (NULL when unparseable)."""
    return J.with_parsed(items, "body", "element")


def flag_candidates(parsed: DataFrame) -> DataFrame:
    """Add whether a body is ``unparsed`` and whether it is a ``candidate``: an object with a ``position`` key."""
    element = F.col("element")
    return parsed.withColumns({
        "unparsed": element.isNull(),
        "candidate": F.coalesce(J.is_object(element) & J.is_present(J.field(element, "position")), F.lit(False)),
    })


def unreadable_pages(items: DataFrame) -> DataFrame:
    """The pages holding at least one body that is not valid JSON: ``snapshot, page``."""
    return (
        with_elements(items.select(*PAGE_KEY, "body"))
        .where(F.col("element").isNull())
        .select(*PAGE_KEY)
        .distinct()
    )


def kept_elements(items: DataFrame) -> DataFrame:
    """Elements of readable pages that are JSON objects with a ``position`` key.

    Keeps every input column and adds the parsed ``element``.
    """
    bad = broadcast_if_small(unreadable_pages(items), MAX_BROADCAST_PAGES)
    readable = with_elements(items).join(bad, PAGE_KEY, "left_anti")
    element = F.col("element")
    return readable.where(J.is_object(element) & J.is_present(J.field(element, "position")))


def read_feed(items: DataFrame) -> DataFrame:
    """Kept feed elements with their place in the feed and their body text unchanged."""
    return kept_elements(items).select("snapshot", "page", "pos", "day", "body")
