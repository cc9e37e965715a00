"""How postings change and how long they stay listed, from every fetch of the feed.

Stored jobs keep a posting's first version only. These operators follow each posting through
all snapshots that list it. Repeats within a snapshot collapse map-side first, so even a
posting that is on every page has one row a snapshot before anything is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.operators.postings import ID_PREFIX, role_of

#: Ids that all postings without an id share, so they don't name one posting.
SHARED_IDS = (ID_PREFIX, f"{ID_PREFIX}None")
VERSION_COLUMNS = ["title", "company", "location", "salary_min", "salary_max", "description", "url"]


def _identified(postings: DataFrame) -> DataFrame:
    return postings.where(~F.col("external_id").isin(*SHARED_IDS))


def posting_history(postings: DataFrame) -> DataFrame:
    """Every version of each posting, with the snapshots between which it was valid.

    A version starts where any of its columns differs from the listing before; a gap in the
    listings starts none, and a return to older content does. Of several rows of a posting in
    one snapshot the last counts. ``valid_to`` is where the next version starts.
    """
    listed = _identified(postings).groupBy("external_id", "snapshot").agg(
        F.max_by(F.struct(*VERSION_COLUMNS), F.struct("page", "pos")).alias("content"))
    own = Window.partitionBy("external_id")
    ordered = own.orderBy("snapshot")
    starts = listed.withColumns({
        "before": F.lag("snapshot").over(ordered),
        "changed": ~F.col("content").eqNullSafe(F.lag("content").over(ordered)),
        "last": F.max("snapshot").over(own),
    }).where(F.col("before").isNull() | F.col("changed"))
    return starts.select(
        "external_id",
        F.row_number().over(ordered).alias("version"),
        F.col("snapshot").alias("valid_from"),
        F.lead("snapshot").over(ordered).alias("valid_to"),
        F.coalesce(F.lead("before").over(ordered), "last").alias("last_listed"),
        "content.*",
    )


def posting_survival(postings: DataFrame) -> DataFrame:
    """The estimated share of postings that stay listed beyond each age, by role.

    A product-limit (Kaplan-Meier) estimate: postings that are still open on the last day count
    among those at risk up to their age so far, and never as closed. Postings of the first day
    are left out, as nobody knows when they were first listed. One row for each role and age in
    days at which a posting closed.
    """
    spans = (
        _identified(postings).groupBy("external_id")
        .agg(F.min("day").alias("first"), F.max("day").alias("last"), F.max_by("title", F.struct("snapshot", "page", "pos")).alias("title"))
        .groupBy(role_of(F.col("title")).alias("role"), "first", "last").agg(F.count("*").alias("n")).checkpoint()
    )
    begun, ended = spans.select(F.min("first")).scalar(), spans.select(F.max("last")).scalar()
    ages = (
        spans.where(F.col("first") > begun)
        .groupBy("role", (F.datediff("last", "first") + 1).alias("age"))
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("last") < ended, F.col("n")).otherwise(0)).alias("closed"))
    )
    older, younger = Window.partitionBy("role").orderBy(F.desc("age")), Window.partitionBy("role").orderBy("age")
    closed = ages.withColumn("at_risk", F.sum("n").over(older)).where("closed > 0")
    return closed.select("role", "age", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(younger).alias("share_listed"))
