"""Fingerprints of documents whose agreement estimates how alike the documents are.

A text's terms are its pairs of neighbouring words, weighted by how often they
occur.  A term that occurs n times stands for n elements: its first occurrence,
its second and so on.  Every element is hashed once, into one of as many bins as
there are samples, and the least hash of each bin is a sample.  An empty bin
takes the sample of another one, chosen by the numbers of both bins.  Two texts
get the same sample with a chance equal to the generalised Jaccard similarity
of their weighted terms.

Everything here is a column expression, so Spark compiles and runs it itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BIN_BITS = 7

#: Samples in a fingerprint; the standard error of a likeness is at most 0.5 / sqrt(SAMPLES), about 0.04.
SAMPLES = 1 << _BIN_BITS

#: Documents in one range when neighbours are looked up.
_RANGE_ROWS = 10_000

_MASK = (1 << 32) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often lambdas inside refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bin(element: Column) -> Column:
    return F.shiftrightunsigned(element, 64 - _BIN_BITS).cast("int")


def candidates(text: Column) -> Column:
    """Hashes of a text's elements, without those that can't be the least of their bin.

    Words are what white space separates.  A text of one word has that word as its only term; an
    empty text has none.
    """
    words = F.array_remove(F.split(text, r"\s+"), "")

    def pairs(words):
        hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
        return F.sort_array(F.slice(hashes, 1, F.greatest(F.size(words) - 1, F.least(F.size(words), F.lit(1)))))

    def useful(terms):  # the first of each bin, and all that occur more than once
        return F.filter(terms, lambda t, i: (i == 0) | (_bin(t) != _bin(F.get(terms, i - 1)))
                        | (t == F.get(terms, i - 1)) | (t == F.get(terms, i + 1)))

    def starts(terms):  # where each distinct term begins among the sorted ones
        return F.filter(F.transform(terms, lambda t, i: F.when((i == 0) | (t != F.get(terms, i - 1)), i)),
                        lambda i: i.isNotNull())

    def numbered(terms, starts):
        return F.flatten(F.transform(starts, lambda s, j: F.transform(
            F.slice(terms, s + 1, F.coalesce(F.get(starts, j + 1), F.size(terms)) - s),
            lambda t, k: F.when(k == 0, t).otherwise(F.xxhash64(t, k)))))

    return _let(_let(_let(words, pairs), useful), lambda terms: _let(starts(terms), lambda s: numbered(terms, s)))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: an array<int> of samples, null for a text without terms."""
    def least(elements):
        return F.filter(elements, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(elements, i - 1))))

    def samples(found, bins):
        def borrowed(k):
            return F.array_min(F.transform(found, lambda x: F.xxhash64(_bin(x), k).bitwiseAND(~_MASK)
                                           .bitwiseOR(x.bitwiseAND(_MASK))))

        def sample(k):
            own = F.get(found, F.nullif(F.array_position(bins, k), F.lit(0).cast("long")).cast("int") - 1)
            return F.shiftright(F.shiftleft(F.coalesce(own, borrowed(k)), 32), 32).cast("int")

        return F.when(F.size(found) > 0, F.transform(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), sample))

    return _let(_let(F.sort_array(candidates(text)), least),
                lambda found: _let(F.transform(found, _bin), lambda bins: samples(found, bins)))


def fingerprints(texts: DataFrame) -> DataFrame:
    """``texts`` with the fingerprint of each row's ``text`` as ``samples`` in its place."""
    return texts.select(*[c for c in texts.columns if c != "text"], fingerprint(F.col("text")).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two fingerprints agree; 1 for two texts without terms."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / SAMPLES
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(same)


def as_text(samples: Column) -> Column:
    """A fingerprint as hex digits, empty for a text without terms."""
    return F.coalesce(F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(_MASK)), 8, "0")), ""), F.lit(""))


def with_next(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with all columns of the next row by ``key``, the first after the last.

    Their names begin with ``next_``; the next key is ``next_key``.

    Rows are sorted within ranges of keys.  The first row of each range is also sent to the range
    before it, so no range has to see another one.
    """
    bounds = docs.agg(F.min(key).alias("low"), F.max(key).alias("high"), F.count("*").alias("n")).first()
    count = max(1, bounds.n // _RANGE_ROWS)
    place = (F.when(F.col(key) == bounds.high, count - 1).otherwise(
        F.width_bucket(F.col(key).cast("double"), F.lit(float(bounds.low)), F.lit(float(bounds.high)),
                       F.lit(count)) - 1).cast("int") if bounds.n and bounds.high > bounds.low else F.lit(0))
    placed = docs.withColumn("_range", place)
    firsts = sorted((r._range, r.first) for r in placed.groupBy("_range").agg(F.min(key).alias("first")).collect())
    earlier = docs.sparkSession.createDataFrame(
        [(r, first, firsts[i - 1][0]) for i, (r, first) in enumerate(firsts)], "_range int, _first long, _before int")
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("_before").alias("range"), F.lit(True).alias("guest"))
    sent = placed.join(F.broadcast(earlier), "_range").select(
        *docs.columns, F.inline(F.when(F.col(key) == F.col("_first"), F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("range").orderBy("guest", key)
    following = [F.lead(c).over(order).alias("next_key" if c == key else f"next_{c}") for c in docs.columns]
    return (sent.select("*", *following)
            .where(~F.col("guest")).drop("range", "guest"))
