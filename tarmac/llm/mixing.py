"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic. Each cell starts with the tokens it
has. Raking scales the cells to the target share of every source, then of every language, then
of every topic, over and over, until all three margins fit. The ratio of a cell's raked weight
to its tokens says how often its documents are taken: a large cell's at most once, by a draw,
and those of a small one several times where one copy of each is less than its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.lookups import bounded_broadcast
from tarmac.session import materialize, read_table

MARGINS = ("source", "lang", "topic")
WORD = r"[^\x20\x09-\x0D]+"


def text_topic(text: str) -> Column:
    """A coarse topic from the form of a text: legal, code, data or prose (also for null)."""
    value = F.lower(F.col(text))
    return (
        F.when(value.rlike(r"licen[sc]ed? |copyright|all rights reserved"), "legal")
        .when(value.rlike(r"\b(def|return|import|function|class)\b.*[(){};]"), "code")
        .when(value.rlike(r"\d[\d\s.,:/-]{12,}\d"), "data")
        .otherwise("prose")
    )


def smoothed_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target share of each value of ``margin``: its share of tokens to ``power``, scaled to sum to 1.

    A power below 1 takes weight from large sources and gives it to small ones.
    """
    by_value = cells.groupBy(margin).agg(F.sum("tokens").alias("had"))
    raised = by_value.select(margin, F.pow(F.col("had").cast("double"), F.lit(power)).alias("part"))
    whole = raised.agg(F.sum("part")).first()[0]
    return raised.select(margin, (F.col("part") / F.lit(whole)).alias("target"))


def given_targets(cells: DataFrame, margin: str, wanted: DataFrame) -> DataFrame:
    """``wanted`` shares (``margin``, ``target``) of those values that have tokens, scaled to sum to 1.

    A value named twice counts with the sum of its shares; null and negative shares count as 0.
    """
    named = wanted.groupBy(F.col(margin).alias("_value")).agg(F.sum(F.greatest("target", F.lit(0.0))).alias("_part"))
    had = cells.select(margin).distinct()
    present = had.join(named, F.col(margin).eqNullSafe(F.col("_value"))).select(margin, F.col("_part").cast("double"))
    whole = present.agg(F.sum("_part")).first()[0]
    if not whole and not had.isEmpty():
        raise ValueError(f"No {margin} with a target above 0 has any tokens")
    return present.select(margin, (F.col("_part") / F.lit(whole)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 12) -> DataFrame:
    """Cells (margins, ``tokens``) with ``weight``: shares that fit every margin's ``target``.

    Targets are tables of a margin's value and its share. Values without a target keep none of
    the weight. The last margin fits exactly, the others as closely as ``rounds`` allow.
    """
    wanted = cells
    for margin, target in targets.items():
        wanted = wanted.join(
            target.select(F.col(margin).alias("_value"), F.col("target").alias(f"_{margin}")),
            F.col(margin).eqNullSafe(F.col("_value")),
            "left",
        ).drop("_value")
    state = materialize(wanted.withColumn("weight", F.col("tokens").cast("double")))
    for _ in range(rounds):
        for margin in targets:
            has = F.sum("weight").over(Window.partitionBy(margin))
            fitted = F.col("weight") * F.coalesce(F.col(f"_{margin}"), F.lit(0.0)) / has
            state = state.withColumn("weight", F.when(has > 0, fitted).otherwise(0.0))
        state = materialize(state)
    return state.select(*cells.columns, "weight")


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    power: float = 0.7,
    share: float = 0.75,
    topic: Column | None = None,
    seed: int = 17,
    targets: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """``docs`` with ``topic``, ``tokens``, ``weight``, ``probability``, ``sampled`` and ``copies``.

    ``targets`` may give tables of shares (columns named like the margin, and ``target``) for ``source``, ``lang``
    and ``topic``. Values missing there are left out of the sample. A margin without a table gets the shares that
    documents have, smoothed by ``power``. ``topic`` is a column of topics, by default rough forms of text.

    ``tokens`` counts words (null text: none). ``copies`` says how often the sample has a
    document. Its expected value is in proportion to the cell's raked weight over the cell's tokens,
    such that the sample has ``share`` times all tokens; whole copies are certain, and a draw decides
    on one more. Sources, languages and topics so get their targets even where a cell has too few tokens. A
    document is ``sampled`` if it has a copy, which happens with ``probability``. A document's draw is a
    hash of its id and text: the same on every run, and equal for repeated rows. Null sources and languages are
    cells of their own. Documents without words have one copy, since they move no margin. Columns already
    named like the results are replaced.
    """
    taken = ["topic", "tokens", "weight", "probability", "sampled", "copies"]
    sized = docs.withColumns(
        {
            "_topic": text_topic(text) if topic is None else topic,
            "_tokens": F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"),
            "_draw": F.pmod(F.xxhash64(id_col, text, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52)),
        }
    ).drop(*taken)
    sized = sized.withColumnsRenamed({"_topic": "topic", "_tokens": "tokens"})
    cells = materialize(sized.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0"))
    given = targets or {}
    if unknown := set(given) - set(MARGINS):
        raise ValueError(f"Targets for {sorted(unknown)}, which are none of {MARGINS}")
    wanted = {
        margin: given_targets(cells, margin, given[margin]) if margin in given else smoothed_targets(cells, margin, power)
        for margin in MARGINS
    }
    size = share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    rates = rake(cells, wanted).select(
        *[F.col(margin).alias(f"_{margin}") for margin in MARGINS],
        "weight",
        (F.col("weight") * F.lit(float(size)) / F.col("tokens")).alias("_rate"),
    )
    same_cell = [sized[margin].eqNullSafe(rates[f"_{margin}"]) for margin in MARGINS]
    return (
        sized.join(bounded_broadcast(rates), same_cell, "left")  # else whole texts are shuffled by source
        .withColumn("_rate", F.when(F.col("tokens") > 0, F.col("_rate")).otherwise(1.0))
        .withColumn("probability", F.least(F.lit(1.0), "_rate"))
        .withColumn("sampled", F.col("_draw") < F.col("probability"))
        .withColumn("copies", F.ceil(F.col("_rate") - F.col("_draw")))
        .drop(*[f"_{margin}" for margin in MARGINS], "_rate", "_draw")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's cell, its raked weight, and how often the mix has the document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    return mix(docs).select(
        "doc_id", "source", "lang", "topic", "tokens", "weight", "probability", "sampled", "copies"
    )
