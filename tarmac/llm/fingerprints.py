"""Document fingerprints by Order MinHash, in Spark's own functions.

A text's runs of ``K`` words are numbered by occurrence, so a repeated run counts each time.
Every numbered run falls by its hash into one of ``BINS`` bins. From each bin the ``TUPLE``
runs with the smallest hashes are taken in the order in which the text has them, and hashed
together. Texts that share runs but not their order thus differ, as they do in edit distance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import read_table

K = 3
BINS_LOG2 = 5
TUPLE = 2
_PLACE_BITS = 31  # positions in a text, up to the longest array; the other bits of a packed value sort before them
_PLACES = (1 << _PLACE_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _equal_before(items: Column, at: Column, same: Callable[[Column], Column]) -> Column:
    """How many items right before ``at`` satisfy ``same``, which holds for an unbroken run of them."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(_PLACE_BITS))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda run, step: F.when(
            (at >= run + step) & F.coalesce(same(F.get(items, at - run - step)), F.lit(False)), run + step
        ).otherwise(run),
    )


def _top(value: Column) -> Column:
    return F.shiftrightunsigned(value, _PLACE_BITS)


def order_minhash(text: Column) -> Column:
    """The fingerprint's coordinates, null where a bin got no run; null text counts as empty."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def number(grams: Column) -> Column:
        packed = F.transform(grams, lambda h, i: F.shiftleft(_top(h), _PLACE_BITS).bitwiseOR(i.cast("bigint")))
        return _let(F.sort_array(packed), lambda ordered: draw(grams, ordered))

    def draw(grams: Column, ordered: Column) -> Column:
        def rank(value: Column, i: Column) -> Column:
            repeated = F.coalesce(_top(F.get(ordered, i - 1)) == _top(value), F.lit(False))
            nth = F.when(repeated, _equal_before(ordered, i, lambda x: _top(x) == _top(value))).otherwise(0)
            draws = F.shiftrightunsigned(F.xxhash64(_top(value), nth), _PLACE_BITS + 1)
            return F.shiftleft(draws, _PLACE_BITS).bitwiseOR(value.bitwiseAND(F.lit(_PLACES)))

        return _let(F.sort_array(F.transform(ordered, rank)), lambda drawn: join(grams, drawn))

    def bin_of(value: Column) -> Column:
        return F.shiftrightunsigned(value, 63 - BINS_LOG2)

    def join(grams: Column, drawn: Column) -> Column:
        least = F.filter(drawn, lambda v, i: F.coalesce(bin_of(F.get(drawn, i - TUPLE)) != bin_of(v), F.lit(True)))
        in_text_order = F.array_sort(
            F.transform(
                least, lambda v: F.shiftleft(bin_of(v), _PLACE_BITS).bitwiseOR(v.bitwiseAND(F.lit(_PLACES)))
            )
        )
        return _let(in_text_order, lambda chosen: coordinates(grams, chosen))

    def coordinates(grams: Column, chosen: Column) -> Column:
        def gram(value: Column) -> Column:
            return F.get(grams, value.bitwiseAND(F.lit(_PLACES)).cast("int"))

        def tuple_hash(number: Column) -> Column:
            mine = F.filter(chosen, lambda v: _top(v) == number)
            start = F.lit(None).cast("bigint")
            joined = F.aggregate(mine, start, lambda so_far, v: F.xxhash64(so_far, gram(v)))
            return F.when(F.size(mine) > 0, joined.bitwiseAND(F.lit(0xFFFFFFFF)))

        return F.transform(F.sequence(F.lit(0), F.lit((1 << BINS_LOG2) - 1)), tuple_hash)

    def runs(h: Column) -> Column:
        return F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, K)]))

    return _let(hashes, lambda h: _let(runs(h), number))


def as_string(coordinates: Column) -> Column:
    """A fingerprint as text, eight digits a coordinate."""
    return F.array_join(
        F.transform(coordinates, lambda c: F.coalesce(F.lpad(F.lower(F.hex(c)), 8, "0"), F.lit("--------"))), ""
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of the coordinates that either text has and on which both agree; 1 where neither has any."""
    agree = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    either = F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x, y)), lambda x: x.isNotNull()))
    return F.when(either > 0, agree / either).otherwise(1.0)


def beside_next(docs: DataFrame, id_col: str, text: str, parts: int | None = None) -> DataFrame:
    """Rows dealt so that a text and the next one in order of id (after the last, the first) share a ``part``.

    Rows are dealt to ``parts`` ranges of ids. The ranges begin at ids that exist, so a copy of
    each range's first row closes the range before it (``closing``) and no range needs another. Rows without
    an id come first; rows of one id follow each other in order of a hash of their texts.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63))).alias("at"),
    )
    fractions = [i / parts for i in range(1, parts)] or [0.5]
    first, cuts = keyed.agg(F.min("at"), F.percentile_approx("at", fractions, 100 * parts)).first()
    starts = sorted({first, *(cuts or [])} - {None}) or [0]
    found = F.array(*[F.lit(start).cast("bigint") for start in starts])
    last = len(starts) - 1
    bits = F.array(*[F.lit(1 << bit) for bit in reversed(range(last.bit_length() or 1))])
    mine = F.aggregate(
        bits,
        F.lit(0),
        lambda low, step: F.when(F.get(found, low + step) <= F.col("at"), low + step).otherwise(low),
    )
    opens = F.get(found, F.col("part")) == F.col("at")
    before = F.when(F.col("part") == 0, F.lit(last)).otherwise(F.col("part") - 1)
    places = F.array(
        F.struct(F.col("part").alias("part"), F.lit(False).alias("closing")),
        F.when(opens, F.struct(before.alias("part"), F.lit(True).alias("closing"))),
    )
    dealt = keyed.withColumn("part", mine).withColumn("place", F.explode(places)).filter("place is not null")
    return dealt.select("id", "text", "at", "place.part", "place.closing")


def fingerprint_pairs(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they and the next text's are.

    The edited copy has the text's last quarter replaced by as much of the beginning of the
    next text. A null text counts as empty; texts without words are all alike.
    """
    order = Window.partitionBy("part").orderBy("closing", "at", F.xxhash64("text"))
    length = F.length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = F.concat(
        F.col("text").substr(F.lit(1), length - quarter), F.col("next_text").substr(F.lit(1), quarter)
    )
    return (
        beside_next(docs, id_col, text)
        .withColumn("next_text", F.lead("text").over(order))
        .select("id", "at", "part", "closing", "text", F.when(~F.col("closing"), edited).alias("edited"))
        .withColumn("mark", order_minhash(F.col("text")))
        .withColumn("next_mark", F.lead("mark").over(order))
        .filter("not closing")
        .withColumn("edited_mark", order_minhash(F.col("edited")))
        .select(
            F.col("id").alias(id_col),
            F.length("text").cast("bigint").alias("n_chars"),
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            as_string(F.col("mark")).alias("fingerprint"),
            as_string(F.col("edited_mark")).alias("edited_fingerprint"),
            likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
            likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document beside those of its edited copy and of the next document."""
    return fingerprint_pairs(read_table(spark, tables_dir, "documents"))
