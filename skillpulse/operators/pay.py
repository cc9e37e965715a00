"""What explains advertised pay: the premium of each skill, and estimates for listings without a salary."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse import vocabulary
from skillpulse.functions.text import NON_WORD_RUN
from skillpulse.operators.demand import salary_midpoint
from skillpulse.operators.postings import role_of, skills_of

#: Slots that the traits of a listing are hashed into, and how strongly their effects are drawn to zero.
TRAIT_SLOTS, SHRINKAGE = 1 << 14, 0.002
_ROLE, _SKILL = "role ", "skill "


def _salary() -> Column:
    return salary_midpoint(F.col("salary_min"), F.col("salary_max"))


def _prefixed(prefix: str, values: Column) -> Column:
    return F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: F.concat(F.lit(prefix), v))


def skill_pay_premium(listings: DataFrame, skills: Sequence[str] = vocabulary.SKILLS) -> DataFrame:
    """``skill, listings, premium``: what each skill adds to pay within a role, 0.05 meaning 5% more.

    The logarithm of a salary is taken as its role's level plus the effects of all skills
    mentioned, fitted by least squares with a penalty of the squared effects. Spark sums how often
    traits occur together; what reaches the equations is bounded by the vocabulary, whatever the number of listings.
    """
    traits = F.concat(F.array(F.concat(F.lit(_ROLE), role_of(F.col("title")))), _prefixed(_SKILL, skills_of(F.col("description"), skills)))
    paid = listings.select(F.ln(_salary()).alias("pay"), traits.alias("t")).where(F.col("pay").isNotNull())
    pairs = F.flatten(F.transform("t", lambda a: F.transform("t", lambda b: F.struct(a.alias("a"), b.alias("b")))))
    sums = paid.select("pay", F.explode(pairs).alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n"), F.sum("pay").alias("pay")).collect()
    names = sorted({row["a"] for row in sums})
    place = {name: i for i, name in enumerate(names)}
    together, pay = np.diag([float(name.startswith(_SKILL)) for name in names]), np.zeros(len(names))
    counts = {}
    for a, b, n, total in sums:
        together[place[a], place[b]] += n
        if a == b:
            pay[place[a]], counts[a] = total, n
    effects = np.linalg.solve(together, pay) if names else pay
    rows = [(name[len(_SKILL):], counts[name], float(np.expm1(effects[place[name]]))) for name in names if name.startswith(_SKILL)]
    return listings.sparkSession.createDataFrame(rows, "skill string, listings bigint, premium double")


def _traits() -> Column:
    """What a listing tells about its pay, as words: title, role, skills, place and company."""
    plain = lambda name: F.regexp_replace(F.lower(F.coalesce(name, F.lit(""))), NON_WORD_RUN, "")
    return F.array_distinct(F.concat(
        F.array(F.concat(F.lit(_ROLE), role_of(F.col("title"))), F.concat(F.lit("place "), plain("location")),
                F.concat(F.lit("company "), plain("company")), F.concat(F.lit("remote "), F.coalesce(F.col("remote").cast("string"), F.lit("")))),
        _prefixed("title ", F.split(F.lower("title"), NON_WORD_RUN)), _prefixed(_SKILL, skills_of(F.col("description")))))


def _first_test_day(listings: DataFrame, test_days: int) -> dt.date | None:
    last = listings.agg(F.max("seen_on")).first()[0]
    return last and last - dt.timedelta(days=test_days - 1)


def estimate_salaries(listings: DataFrame, test_days: int = 30) -> DataFrame:
    """``listing_id, stated, estimated`` for listings without a salary and all of the last ``test_days`` days.

    A linear model of the salary's logarithm learns only from listings before those days, so that
    :func:`estimate_error` can judge it on them. Without a salary to learn from, no estimate is given.
    """
    start = _first_test_day(listings, test_days)
    rows = listings.select("listing_id", "seen_on", _salary().alias("stated"), _traits().alias("traits"))
    asked = rows.where(F.col("stated").isNull() | (F.col("seen_on") >= F.lit(start)))
    known = rows.where((F.col("seen_on") < F.lit(start)) & F.col("stated").isNotNull()).withColumn("pay", F.ln("stated"))
    if known.isEmpty():
        return asked.select("listing_id", "stated", F.lit(None).cast("double").alias("estimated"))
    slots = HashingTF(numFeatures=TRAIT_SLOTS, binary=True, inputCol="traits", outputCol="slots")
    model = LinearRegression(featuresCol="slots", labelCol="pay", predictionCol="expected", regParam=SHRINKAGE, standardization=False, solver="l-bfgs").fit(slots.transform(known))
    return model.transform(slots.transform(asked)).select("listing_id", "stated", F.exp("expected").alias("estimated"))


def estimate_error(listings: DataFrame, estimates: DataFrame, test_days: int = 30) -> DataFrame:
    """One row: listings of the test days with a salary, the estimates' mean absolute error there, and that of the earlier median."""
    start = _first_test_day(listings, test_days)
    median = listings.where(F.col("seen_on") < F.lit(start)).select(F.percentile_approx(_salary(), 0.5)).scalar()
    tested = listings.where(F.col("seen_on") >= F.lit(start)).select("listing_id").join(estimates, "listing_id").where(F.col("stated").isNotNull())
    return tested.agg(
        F.count(F.lit(1)).alias("listings"), F.avg(F.abs(F.col("estimated") - F.col("stated"))).alias("error"),
        F.avg(F.abs(median - F.col("stated"))).alias("error_of_median"))
