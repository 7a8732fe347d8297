"""Document fingerprints by winnowing, in built-in SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A gram is this many consecutive pieces.  A piece is a word of up to 24 characters; longer runs,
# such as text written without spaces, give one piece per character, wherever they start.
GRAM_PIECES = 5
PIECE = r"(?<!\S)\S{1,24}+(?!\S)|\S"
# log2 of the window: every 8 consecutive grams keep at least one.
WINDOW_STEPS = 3
# A kept gram is one long: 32 bits of hash above 31 bits that fall with the position.
LAST_POSITION = (1 << 31) - 1


def _after(array: Column, steps: int) -> Column:
    return F.slice(array, steps + 1, F.greatest(F.size(array), F.lit(1)))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the kept grams of column ``text``, as longs in text order.

    Each gram's hash rolls up from its pieces' hashes.  In every window of 8
    grams the smallest hash is kept, the rightmost one on ties, so two texts
    sharing 12 pieces in a row share a kept gram.  Shorter texts have one gram
    or one window; NULL and blank texts keep nothing.
    """
    hashes, grams = f"_{name}_hashes", f"_{name}_grams"
    combine = lambda a, b: F.xxhash64(a, b)
    df = df.withColumn(hashes, F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0)),
        lambda piece: F.xxhash64(piece)))
    df = df.withColumn(grams, F.zip_with(hashes, _after(F.col(hashes), 1), combine))
    df = df.withColumn(grams, F.zip_with(grams, _after(F.col(grams), 2), combine))
    df = df.withColumn(grams, F.slice(
        F.zip_with(grams, _after(F.col(hashes), GRAM_PIECES - 1), combine),
        1, F.greatest(F.size(hashes) - (GRAM_PIECES - 1), F.lit(1))))
    df = df.withColumn(grams, F.transform(grams, lambda gram, at: F.shiftleft(
        gram.bitwiseAND(F.lit(0xFFFFFFFF)), 31).bitwiseOR(F.lit(LAST_POSITION) - at)))
    df = df.withColumn(hashes, F.size(grams))
    for step in range(WINDOW_STEPS):
        df = df.withColumn(grams, F.zip_with(grams, _after(F.col(grams), 1 << step),
                                            lambda a, b: F.least(a, b)))
    kept = F.slice(grams, 1, F.greatest(F.col(hashes) - ((1 << WINDOW_STEPS) - 1), F.lit(1)))
    return df.withColumn(name, F.array_distinct(kept)).drop(hashes, grams)


def gram_hashes(kept: Column) -> Column:
    return F.transform(kept, lambda gram: F.shiftright(gram, 31))


def as_text(kept: Column) -> Column:
    """Kept grams as ``hash@position`` in hexadecimal and decimal, joined by spaces."""
    return F.concat_ws(" ", F.transform(kept, lambda gram: F.concat(
        F.lower(F.hex(F.shiftright(gram, 31))), F.lit("@"),
        (F.lit(LAST_POSITION) - gram.bitwiseAND(F.lit(LAST_POSITION))).cast("string"))))


def likeness(left: Column, right: Column) -> Column:
    """Share of common gram hashes among all of two fingerprints; 1 if both are empty."""
    a, b = gram_hashes(left), gram_hashes(right)
    common = F.size(F.array_intersect(a, b))
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(common / F.greatest(every, F.lit(1)))


def with_next(df: DataFrame, order: str, columns: list[str], blocks: int) -> DataFrame:
    """Add ``next_<column>``: each column of the next row by descending ``order``.

    The last row is followed by the first.  Rows are dealt into ranges of
    ``order``; the first row of each range is copied to the end of the one
    before it, so a range is complete in itself and rows move once.  Only the
    range limits reach the driver.  Rows without a value come last; equal
    values follow in the order of their hashes.
    """
    place = F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63)))
    shares = [i / blocks for i in range(1, blocks)] or [0.5]
    limits = df.agg(F.percentile_approx(place, shares, 10 * blocks)).first()[0] or []
    limits = F.array(*[F.lit(limit) for limit in sorted(set(limits))]).cast("array<bigint>")
    placed = (df.withColumn("_place", place)
              .withColumn("_block", F.size(F.filter(limits, lambda limit: limit < F.col("_place")))))
    firsts = (placed.select("_block", "_place").groupBy("_block").agg(F.max("_place").alias("first"))
              .orderBy(F.desc("_block")).collect())
    followers = [(row["first"], before["_block"])
                 for before, row in zip(firsts, firsts[1:] + firsts[:1])]
    copies = df.sparkSession.createDataFrame(followers, "_place bigint, _before int")
    guests = (placed.where(F.col("_place").isin([place for place, _ in followers]))
              .join(F.broadcast(copies), "_place").withColumn("_block", F.col("_before")).drop("_before"))
    both = placed.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))
    window = "(PARTITION BY _block ORDER BY _guest, _place DESC, xxhash64(text))"
    return (both.withColumns({f"next_{c}": F.expr(f"lead({c}) OVER {window}") for c in columns})
            .where("NOT _guest").drop("_guest", "_place", "_block"))
