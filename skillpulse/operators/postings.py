"""Feed elements to postings: normalization, rejection, role labels and skill lists.

All of it is one projection over the parsed element: field lookups on the VARIANT,
``CASE WHEN`` chains and literal regular expressions, so a posting never leaves
whole-stage generated code and never crosses a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse import vocabulary
from skillpulse.functions import json as J
from skillpulse.functions.text import NON_WORD_RUN, unix_lines, whole_word_pattern
from skillpulse.sources.feed import kept_elements

# Prefix of every stored posting id from this feed, and the feed's source label.
ID_PREFIX = "remoteok-"
SOURCE = "remoteok"

# Rejection reasons, in the order they are checked.
NULL_TITLE = "null_title"
NULL_DESCRIPTION = "null_description"
BAD_TAGS = "bad_tags"
BAD_SALARY = "bad_salary"

POSTING_COLUMNS = [
    "snapshot", "page", "pos", "day", "external_id", "title", "company", "location",
    "remote", "salary_min", "salary_max", "description", "source", "url",
]

_INT_TEXT = r"^[+-]?[0-9]+$"
_WORD_ONLY = re.compile(r"^\w+$")


def _salary(value: Column) -> tuple[Column, Column]:
    """(is acceptable, integer value) of a salary field.

    Absent, JSON null, number 0 and '' give NULL; an integral number or a decimal-integer
    string gives that integer (so "0" gives 0). Anything else, or a value outside the
    32-bit range, is not acceptable.
    """
    kind = J.kind(value)
    text = J.as_string(value)
    number = F.try_variant_get(value, "$", "decimal(38,6)")
    from_number = F.when(number == F.floor(number), number.try_cast("int"))
    from_text = F.when(text.rlike(_INT_TEXT), text.try_cast("int"))
    is_int_number = J.is_number(value) & (number == F.floor(number))
    ok = (
        value.isNull()
        | (kind == "VOID")
        | (J.is_number(value) & (number == 0))
        | (is_int_number & from_number.isNotNull())
        | ((kind == "STRING") & ((text == "") | from_text.isNotNull()))
    )
    val = (
        F.when(value.isNull() | (kind == "VOID"), F.lit(None).cast("int"))
        .when(J.is_number(value), F.when(number != 0, from_number))
        .when(kind == "STRING", F.when(text != "", from_text))
    )
    return F.coalesce(ok, F.lit(False)), val


def assess_postings(elements: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalized columns plus ``reason`` (NULL when the element can be stored).

    ``elements`` carries the parsed VARIANT ``element`` and its feed place, as produced by
    :func:`skillpulse.sources.feed.kept_elements`; ``keep`` names extra columns to carry.
    """
    v = F.col("element")
    ident, position = J.field(v, "id"), J.field(v, "position")
    company, location, url = J.field(v, "company"), J.field(v, "location"), J.field(v, "url")
    description, tags = J.field(v, "description"), J.field(v, "tags")
    salary_min_ok, salary_min = _salary(J.field(v, "salary_min"))
    salary_max_ok, salary_max = _salary(J.field(v, "salary_max"))

    tag_items = J.as_variant_array(tags)
    tags_ok = tag_items.isNotNull() & F.forall(
        tag_items, lambda x: x.isNotNull() & (F.schema_of_variant(x) == "STRING")
    )
    reason = (
        F.when(~F.coalesce(J.is_string(position), F.lit(False)), F.lit(NULL_TITLE))
        .when(J.is_json_null(description), F.lit(NULL_DESCRIPTION))
        .when(J.is_present(tags) & ~F.coalesce(tags_ok, F.lit(False)), F.lit(BAD_TAGS))
        .when(~(salary_min_ok & salary_max_ok), F.lit(BAD_SALARY))
    )

    ident_text = (
        F.when(ident.isNull(), F.lit(""))
        .when(J.is_json_null(ident), F.lit("None"))
        .when(J.kind(ident) == "BOOLEAN", F.initcap(J.as_string(ident)))
        .otherwise(J.as_string(ident))
    )

    def copied(value: Column, absent: str) -> Column:
        return F.when(value.isNull(), F.lit(absent)).otherwise(J.as_string(value))

    tag_text = F.coalesce(
        F.array_join(F.try_variant_get(tags, "$", "array<string>"), " "), F.lit("")
    )
    text = F.concat(F.coalesce(J.as_string(description), F.lit("")), F.lit(" "), tag_text)

    return elements.select(
        "snapshot", "page", "pos", "day",
        F.concat(F.lit(ID_PREFIX), ident_text).alias("external_id"),
        J.as_string(position).alias("title"),
        copied(company, "").alias("company"),
        copied(location, "Remote").alias("location"),
        F.lit(True).alias("remote"),
        salary_min.alias("salary_min"),
        salary_max.alias("salary_max"),
        text.alias("description"),
        F.lit(SOURCE).alias("source"),
        copied(url, "").alias("url"),
        reason.alias("reason"),
        "body",
        *keep,
    )


def assessed_feed(items: DataFrame) -> DataFrame:
    """:func:`assess_postings` over the kept elements of raw feed items."""
    return assess_postings(kept_elements(items))


def normalize_postings(items: DataFrame) -> DataFrame:
    """Feed items to storable postings: one row per kept element that passes every check."""
    return assessed_feed(items).where(F.col("reason").isNull()).select(*POSTING_COLUMNS)


def reject_postings(items: DataFrame, with_body: bool = False) -> DataFrame:
    """Kept elements that cannot be stored, with the first failing check as ``reason``.

    With ``with_body`` the element text is kept too, which is the quarantine layout.
    """
    cols = ["snapshot", "page", "pos", "reason"] + (["day", "body"] if with_body else [])
    return assessed_feed(items).where(F.col("reason").isNotNull()).select(*cols)


def role_of(title: Column, rules: Sequence[tuple[str, str]] = vocabulary.ROLE_RULES) -> Column:
    """Role label of a title: the first rule whose pattern occurs in the lower-cased title."""
    lowered = F.lower(title)
    expr = None
    for role, pattern in rules:
        cond = lowered.rlike(unix_lines(pattern))
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return expr.otherwise(F.lit(vocabulary.OTHER_ROLE))


def skills_of(text: Column, skills: Sequence[str] = vocabulary.SKILLS) -> Column:
    """Skills found as whole words in the lower-cased text, once each, in vocabulary order.

    A skill made only of word characters occurs as a whole word exactly when it equals a
    maximal run of word characters, so the text is split once into such runs, which are
    looked up among the skills. Skills holding other characters ("power bi", "scikit-learn")
    equal no run; they get a literal regular expression with look-arounds, guarded by a cheap
    ``contains``. The text is lower-cased once, as no part of the search stands in a condition or
    a lambda, where Spark would evaluate it anew. ``array_intersect`` keeps the order of its first
    argument, the vocabulary. NULL text gives NULL.
    """
    lowered = F.lower(text)
    found = F.split(lowered, NON_WORD_RUN)
    multi = [t for t in skills if not _WORD_ONLY.match(t)]
    if multi:
        found = F.concat(found, F.array(*[
            F.when(lowered.contains(t) & lowered.rlike(whole_word_pattern(t)), F.lit(t))
            for t in multi
        ]))
    return F.array_intersect(F.array(*[F.lit(t) for t in skills]), found)


def classify_roles(jobs: DataFrame, rules: Sequence[tuple[str, str]] = vocabulary.ROLE_RULES
                   ) -> DataFrame:
    """``external_id, role`` for every job."""
    return jobs.select("external_id", role_of(F.col("title"), rules).alias("role"))


def extract_skills(jobs: DataFrame, skills: Sequence[str] = vocabulary.SKILLS) -> DataFrame:
    """``external_id, skill``: one row per job and skill its description mentions."""
    return jobs.select(
        "external_id", F.explode(skills_of(F.col("description"), skills)).alias("skill")
    )


def label_postings(postings: DataFrame,
                   rules: Sequence[tuple[str, str]] = vocabulary.ROLE_RULES,
                   skills: Sequence[str] = vocabulary.SKILLS) -> DataFrame:
    """Add ``role`` (from the title) and ``skills`` (from the description) to postings."""
    return postings.withColumns({
        "role": role_of(F.col("title"), rules),
        "skills": skills_of(F.col("description"), skills),
    })
