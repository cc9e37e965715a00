"""Document fingerprints as invertible Bloom lookup sketches of paragraph digests.

A sketch is a table of cells. Each paragraph's digest goes to three of them, which keep the exclusive or of
their digests; a digest carries its own checksum, so a cell that holds a single one shows.
Subtracting two sketches cancels what the texts share, and peeling such cells recovers the
differing paragraphs one by one. Digests are first dealt into small parts by their value, each with a
table of its own, so that the work stays in proportion to the text. The number of parts grows with the
text in powers of two, and each table is large enough to give back all its digests. So two fingerprints
always tell all that differs: where a subtracted table can't be peeled, or the sizes are
different, both sides are peeled and compared.

Everything is built from column functions. Defined results: a null text is an empty one; equal
texts have equal fingerprints and a likeness of 1; documents without a key have no next one;
repeated keys follow each other in the order of their texts' hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.sources.tables import broadcast_if_small

#: Where a text is cut: at line breaks and after sentences.
PARAGRAPH_END = r"\n|(?<=[.!?])\s"
#: Documents that are put in order together, on average.
GROUP_ROWS = 512
#: Even shares that the keys are cut into before they are grouped.
KEY_RANGES = 256
#: Group heads that are sent to every task; more of them are joined by a shuffle.
MAX_BROADCAST_ROWS = 500_000
#: Cells for each of the three hashes in a part's table, by attempt.
WIDTHS = (1 << 2, 1 << 4, 1 << 8, 1 << 14)
CHECK_BITS = 20
CHECK_MASK = (1 << CHECK_BITS) - 1
#: Digests in a part, on average, at most.
PART_DIGESTS = 3


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` worked out once."""
    return F.transform(F.array(value), body)[0]


def _checksum(value: Column) -> Column:
    return F.xxhash64(F.shiftrightunsigned(value, CHECK_BITS)).bitwiseAND(F.lit(CHECK_MASK))


def digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs: 44 bits of a hash and 20 that check them."""
    high = F.transform(F.split(text, PARAGRAPH_END), lambda p: F.shiftleft(F.xxhash64(p), CHECK_BITS))
    return F.array_distinct(F.transform(high, lambda d: d.bitwiseOR(_checksum(d))))


def _place(digest: Column, third: int, width: Column) -> Column:
    """A digest's cell in a third of the table: each goes by bits of its own."""
    return F.shiftrightunsigned(digest, CHECK_BITS + 1 + 14 * third).bitwiseAND(width - 1)


def sketch(values: Column, width: Column) -> Column:
    """The table of a set of digests, ``width`` cells for each third."""
    def cells(third: int) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), width - 1), lambda c: F.aggregate(
            values, F.lit(0).cast("long"), lambda s, d: F.when(_place(d, third, width) == c, s.bitwiseXOR(d)).otherwise(s)))

    return F.concat(*[cells(third) for third in range(3)])


def subtract(a: Column, b: Column) -> Column:
    """The sketch of what only one of two sets has."""
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def peel(table: Column) -> Column:
    """The digests that a table holds, or null if some can't be recovered."""
    width = (F.size(table) / 3).cast("long")
    single = lambda x: (x != 0) & (x.bitwiseAND(F.lit(CHECK_MASK)) == _checksum(x))

    def without(cells: Column, x: Column) -> Column:
        places = F.array(*[_place(x, third, width) + third * width for third in range(3)])
        return let(places, lambda own: F.transform(cells, lambda c, i: F.when(F.array_contains(own, i.cast("long")), c.bitwiseXOR(x)).otherwise(c)))

    def step(state: Column, _: Column) -> Column:
        following = let(F.get(F.filter(state["cells"], single), F.lit(0)), lambda x: F.when(
            x.isNull(), F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.lit(True).alias("done"))).otherwise(
            F.struct(without(state["cells"], x).alias("cells"), F.array_append(state["found"], x).alias("found"), F.lit(False).alias("done"))))
        return F.when(state["done"], state).otherwise(following)

    start = F.struct(table.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.size(table)), start, step, lambda state: F.when(~F.exists(state["cells"], lambda c: c != 0), state["found"]))


def parts(values: Column, bits: Column) -> Column:
    """A set of digests dealt into 2 ** bits parts by value, in two steps."""
    count = lambda b: F.pow(F.lit(2), b).cast("int")
    deal = lambda own, n, shift: F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.filter(own, lambda d: F.pmod(F.shiftrightunsigned(d, shift), n) == i))
    return F.flatten(F.transform(deal(values, count(F.floor(bits / 2)), 0), lambda own: deal(own, count(F.ceil(bits / 2)), 10)))


def fingerprint(values: Column) -> Column:
    """A set's number of digests and its parts' tables, each as wide as it takes to give back all of its digests."""
    def table(own: Column) -> Column:
        def attempt(found: Column, width: Column) -> Column:
            return F.coalesce(found, let(sketch(own, width), lambda t: F.when(F.size(peel(t)) == F.size(own), t)))

        return F.aggregate(F.array(*[F.lit(w).cast("long") for w in WIDTHS]), F.lit(None).cast("array<bigint>"), attempt)

    bits = F.greatest(F.lit(0), F.ceil(F.log2(F.size(values) / PART_DIGESTS)))
    return F.struct(F.size(values).alias("n"), F.transform(let(bits, lambda b: parts(values, b)), table).alias("parts"))


def differing(a: Column, b: Column) -> Column:
    """The digests that are in one of two fingerprinted sets only."""
    either = lambda x, y: let(F.struct(x.alias("x"), y.alias("y")), lambda p: F.concat(F.array_except(p["x"], p["y"]), F.array_except(p["y"], p["x"])))
    everything = lambda sketches: F.flatten(F.transform(sketches, peel))

    def in_part(x: Column, y: Column) -> Column:
        subtracted = F.when(F.size(x) == F.size(y), peel(subtract(x, y)))
        return F.when(x == y, F.array().cast("array<bigint>")).otherwise(F.coalesce(subtracted, either(peel(x), peel(y))))

    same_size = F.size(a["parts"]) == F.size(b["parts"])
    found = F.when(same_size, F.flatten(F.zip_with(a["parts"], b["parts"], in_part))).otherwise(either(everything(a["parts"]), everything(b["parts"])))
    return F.when(a.isNotNull() & b.isNotNull(), found)


def written(sketches: Column) -> Column:
    """A fingerprint as text: the number of digests, then each part's cells in hexadecimal."""
    return F.concat_ws("/", sketches["n"].cast("string"), F.transform(sketches["parts"], lambda t: F.array_join(F.transform(t, F.hex), "-")))


def _next_lower(values: DataFrame, column: str, width: int = 4096) -> DataFrame:
    """For each distinct value the next lower one; for the lowest, the highest."""
    grouped = values.withColumn("_g", F.floor(F.col(column) / width))
    inner = F.lead(column).over(Window.partitionBy("_g").orderBy(F.desc(column)))
    tops = grouped.groupBy("_g").agg(F.max(column).alias("_top"))
    # one row for width values; its window sees every group
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("_g"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = tops.select("_g", F.coalesce(F.lead("_top").over(order), F.first("_top").over(whole)).alias("_below"))
    return grouped.withColumn("_next", inner).join(tops, "_g").select(column, F.coalesce("_next", "_below").alias("lower"))


def key_groups(docs: DataFrame, key: str) -> Column:
    """A number for each key that puts about ``GROUP_ROWS`` neighbouring documents together and ascends with the keys.

    The keys' quantiles cut them into ranges, and each range is divided evenly. So where keys lie
    unevenly, only the range that holds the gap gives a large group. Far-off keys are most likely at the
    ends, where ranges are halved further.
    """
    tails = [2.0 ** -i for i in range(9, 14)]
    shares = sorted([i / KEY_RANGES for i in range(KEY_RANGES + 1)] + tails + [1 - share for share in tails])
    own = F.col(key).cast("long")
    found = docs.agg(F.percentile_approx(own, shares, 1 << 14).alias("cuts"), F.min(own).alias("low"), F.count(key).alias("n")).first()
    n = found["n"]
    if not n:
        return F.lit(None).cast("long")
    step = 1  # few documents need fewer ranges
    while step < KEY_RANGES and n * step < KEY_RANGES * GROUP_ROWS:
        step *= 2
    wanted = lambda share: share * KEY_RANGES % step == 0 or GROUP_ROWS <= n * min(share, 1 - share) < n / KEY_RANGES
    cuts = sorted({found["low"], *(cut for share, cut in zip(shares, found["cuts"]) if wanted(share))})
    parts = 1 + n // (KEY_RANGES * GROUP_ROWS)
    widths = [-(-(high - low) // parts) for low, high in zip(cuts, cuts[1:])] + [1]
    ranges = F.array(*(F.struct(F.lit(low).cast("long").alias("low"), F.lit(width).cast("long").alias("width"), F.lit(i * parts).cast("long").alias("first"))
                       for i, (low, width) in enumerate(zip(cuts, widths))))
    return let(F.try_element_at(F.filter(ranges, lambda r: r["low"] <= own), F.lit(-1)), lambda r: r["first"] + F.floor((own - r["low"]) / r["width"]))


def with_next_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``sketches``, ``next_text`` and ``next_sketches``: of the document with the next lower key.

    Documents are ordered in groups of neighbouring keys. The first document of each group is
    also sent to the group above, where it follows the last.
    """
    group = key_groups(docs, key)
    heads = docs.where(F.col(key).isNotNull()).groupBy(group.alias("_group")).agg(F.max(key).alias("_head"))
    above = _next_lower(heads.select("_group"), "_group").join(heads.withColumnRenamed("_group", "lower"), "lower")
    targets = above.select(F.col("_head").alias(key), F.col("_group").alias("_also"))
    rows = (
        docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .join(broadcast_if_small(targets, MAX_BROADCAST_ROWS), key, "left")
        .withColumns({"sketches": let(digests(F.col("text")), fingerprint), "_hash": F.xxhash64("text")})
    )
    rows = rows.select("*", F.explode(F.array(
        F.struct(group.alias("group"), F.lit(False).alias("copy")), F.struct(F.col("_also").alias("group"), F.lit(True).alias("copy")))).alias("_in"))
    rows = rows.where(~F.col("_in.copy") | F.col("_in.group").isNotNull()).select("*", "_in.group", "_in.copy")
    # documents without a key have nothing to follow: each hash is a group of its own
    order = Window.partitionBy("group", F.when(F.col("group").isNull(), F.col("_hash"))).orderBy("copy", F.desc(key), "_hash")
    keyed = F.col(key).isNotNull()
    return rows.select(
        key, "text", "sketches", "copy",
        F.when(keyed, F.lead("text").over(order)).alias("next_text"), F.when(keyed, F.lead("sketches").over(order)).alias("next_sketches"),
    ).where(~F.col("copy")).drop("copy")


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version that ends like the next document begins.

    The edited text has the last third of the code points replaced by as many from the start of
    the document with the next lower key; the lowest key is followed by the highest.
    Returns ``key, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next, differing_edited, differing_next``; the last two are the digests of the paragraphs
    that only one of the two texts has, recovered from the fingerprints.
    """
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), cut))
    rows = with_next_text(docs, key, text).withColumn("n_chars", F.char_length("text").cast("long")).withColumn("_edited", edited)
    own, changed, following = F.col("sketches"), F.col("_changed"), F.col("next_sketches")
    rows = rows.withColumn("_changed", let(digests(F.col("_edited")), fingerprint))
    found = rows.select(
        F.col(key), "n_chars", F.sha2(F.col("_edited"), 256).alias("edited_sha256"), written(own).alias("fingerprint"), written(changed).alias("edited_fingerprint"),
        let(F.struct(own.alias("a"), changed.alias("b"), following.alias("c")), lambda p: F.struct(
            p["a"]["n"].alias("n"), p["b"]["n"].alias("n_edited"), p["c"]["n"].alias("n_next"),
            differing(p["a"], p["b"]).alias("edited"), differing(p["a"], p["c"]).alias("next"))).alias("_d"))
    # 1 for equal sets of digests, 0 for sets without a common one
    near = lambda other: let(F.col("_d"), lambda d: F.when(d[other].isNotNull(), 1.0 - F.size(d[other]) / (d["n"] + d[f"n_{other}"])))
    return found.select(
        key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", near("edited").alias("near_edited"), near("next").alias("near_next"),
        F.col("_d.edited").alias("differing_edited"), F.col("_d.next").alias("differing_next"))
