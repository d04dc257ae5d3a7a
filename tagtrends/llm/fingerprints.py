"""Document fingerprints as homomorphic hashes of a text's paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each lane modulo a power of two.  The order of
paragraphs therefore does not matter, and a paragraph that is inserted or
deleted changes the fingerprint by its own vector alone (``combine``).

The first ``SEALS`` lanes hold 32-bit hashes of whole paragraphs and decide
equality.  Each further lane is one signed 32-bit coordinate: every clause of a
paragraph adds or takes one in one of them, which no text is long enough to
overflow.  Inner products of the coordinates estimate how many clauses two
documents share.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.llm.store import row_number_in_scan

SEALS = 8
COORDINATES = 128
CLAUSE_END = r"[\n.,;:!?]+"

# Most ranges that ids are cut into, and rows meant for each.
MOST_RANGES = 4096
RANGE_ROWS = 2048
CHUNK = 64

LOW, HALF = 2**32 - 1, 2**31
LEAST, GREATEST = -2**63, 2**63 - 1


def fingerprint(text: Column) -> Column:
    """The lanes of a text's fingerprint; null counts as empty, and an empty text is one empty paragraph.

    The sums run over the arrays of one row, so no clause leaves its row and
    nothing is shuffled.
    """
    body = F.coalesce(text, F.lit(""))
    low, zero = F.lit(LOW), F.lit(0).cast("long")

    def seal(paragraphs: Column, i: int) -> Column:
        half = lambda h: F.shiftrightunsigned(h, 32) if i % 2 else h.bitwiseAND(low)
        return F.aggregate(paragraphs, zero, lambda total, p: total + half(F.xxhash64(F.lit(i // 2), p))).bitwiseAND(low)

    def pair(clauses: Column, slot: Column) -> Column:
        # Two coordinates are summed in one number: the second in the upper half, where a negative first one borrows.
        own = F.filter(clauses, lambda c: F.shiftright(c, 2) == slot)
        one = lambda c: F.call_function("shiftleft", F.lit(1).cast("long") - F.lit(2) * c.bitwiseAND(F.lit(1)), F.lit(16) * c.bitwiseAND(F.lit(2)))
        return F.aggregate(own, zero, lambda total, c: total + one(c),
                           lambda t: F.array(t.bitwiseAND(low), F.shiftright(t + F.lit(HALF), 32).bitwiseAND(low)))

    # An empty clause only tells where a paragraph stands: before the end of a line or of the text.
    clauses = F.transform(F.filter(F.split(body, CLAUSE_END), lambda c: c != ""), lambda c: F.pmod(F.xxhash64(c), F.lit(2 * COORDINATES)).cast("int"))
    seals = _bound(F.split(body, "\n"), lambda paragraphs: F.array(*[seal(paragraphs, i) for i in range(SEALS)]))
    return F.concat(seals, _bound(clauses, lambda c: F.flatten(F.transform(F.sequence(F.lit(0), F.lit(COORDINATES // 2 - 1)), lambda slot: pair(c, slot)))))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def as_text(lanes: Column) -> Column:
    """Lower-case hexadecimal form, eight digits a lane."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint after the paragraphs of ``b`` are inserted into ``a`` (or deleted, with sign -1).

    It equals the fingerprint of the joined text if ``b`` was made from whole
    paragraphs.
    """
    return F.zip_with(a, b, lambda x, y: (x + F.lit(sign) * y).bitwiseAND(F.lit(LOW)))


def coordinates(lanes: Column) -> Column:
    """The signed coordinates of a fingerprint."""
    return F.transform(F.slice(lanes, SEALS + 1, COORDINATES), lambda x: (x + F.lit(HALF)).bitwiseAND(F.lit(LOW)) - F.lit(HALF))


def product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x).cast("double")


def likeness(same: Column, ab: Column, aa: Column, bb: Column) -> Column:
    """Estimated share of common clauses from inner products: 1 for equal fingerprints, at least 0."""
    union = aa + bb - ab
    return F.when(same, F.lit(1.0)).when(union > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), ab / union))).otherwise(F.lit(0.0))


def compare_with_edits(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint every text of a stored table, an edited copy of it, and compare.

    The edited copy replaces the last third of a text (rounded down, in code
    points) by the start of the next text in descending ``key`` order; the first
    text follows the last.  Returns ``key, n_chars, edited_sha256, lanes,
    edited_lanes, near_edited, near_next``; the last two are the likeness to the
    edited text and to the next one.  Null keys come last; rows of equal keys follow each other in
    scan order.  ``key`` is a number.

    Neighbours meet without a global sort: keys are cut into ranges, and the first
    row of each range also visits the range that comes before it.
    """
    order = F.coalesce(docs[f"`{key}`"].cast("long"), F.lit(LEAST))
    tops = _range_tops(docs.select(order.alias("order")))
    place, is_top = _range_of(F.col("order"), tops)
    rows = docs.select(docs[f"`{key}`"].alias("key"), order.alias("order"), row_number_in_scan().alias("row"), F.coalesce(docs[f"`{text}`"], F.lit("")).alias("text"))
    own = F.struct(place.alias("range"), F.lit(False).alias("guest"))
    visit = F.struct(((place + 1) % len(tops)).cast("int").alias("range"), F.lit(True).alias("guest"))
    placed = rows.select("*", F.explode(F.when(is_top, F.array(own, visit)).otherwise(F.array(own))).alias("at")).select("*", "at.*").drop("at")

    in_order = Window.partitionBy("range").orderBy("guest", F.desc("order"), "row")
    third = F.expr("n_chars div 3").cast("int")
    edited = (placed.withColumn("following", F.lead("text").over(in_order)).withColumn("n_chars", F.char_length("text"))
              .withColumn("edited", F.concat(F.expr("left(text, n_chars - cast(n_chars div 3 as int))"), F.coalesce(F.substring("following", F.lit(1), third), F.lit("")))))
    marks = edited.select("range", "guest", "order", "row", "key", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                          _mark(F.col("text")).alias("own"), F.when(~F.col("guest"), _mark(F.col("edited"))).alias("edited"))
    seen = marks.withColumn("next", F.lead("own").over(in_order)).where("not guest")
    like = lambda m: likeness(F.col("own.lanes") == F.col(f"{m}.lanes"), product(F.col("own.signed"), F.col(f"{m}.signed")), F.col("own.self"), F.col(f"{m}.self"))
    return seen.select(F.col("key").alias(key), F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", F.col("own.lanes").alias("lanes"),
                       F.col("edited.lanes").alias("edited_lanes"), like("edited").alias("near_edited"), like("next").alias("near_next"))


def _mark(text: Column) -> Column:
    """A text's fingerprint with its coordinates and their product with themselves."""
    signed = lambda lanes: _bound(coordinates(lanes), lambda x: F.struct(lanes.alias("lanes"), x.alias("signed"), product(x, x).alias("self")))
    return _bound(fingerprint(text), signed)


def _range_tops(orders: DataFrame) -> list[int]:
    """The largest value of each of at most ``MOST_RANGES`` ranges that hold about equally many rows."""
    ranges = min(MOST_RANGES, orders.count() // RANGE_ROWS + 1)
    cuts = orders.agg(F.percentile_approx("order", [(i + 1) / ranges for i in range(ranges)], 10000)).first()[0] or []
    place, _ = _range_of(F.col("order"), [*sorted(set(cuts) - {GREATEST}), GREATEST])
    tops = orders.groupBy(place.alias("range")).agg(F.max("order").alias("top")).collect()
    return sorted(r["top"] for r in tops) or [GREATEST]


def _range_of(order: Column, tops: list[int]) -> tuple[Column, Column]:
    """The number of the range that holds a value, and whether the value is its top; found in two short searches."""
    chunks = [tops[i:i + CHUNK] for i in range(0, len(tops), CHUNK)]
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    below = lambda values: F.size(F.filter(values, lambda top: top < order))
    chunk = below(longs([c[-1] for c in chunks]))
    inside = F.get(F.array(*[longs(c) for c in chunks]), chunk)
    within = below(inside)
    return (chunk * CHUNK + within).cast("int"), F.get(inside, within) == order
