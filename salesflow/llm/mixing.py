"""Mixing a corpus to target weights by iterative proportional fitting.

The corpus is summed to cells (source, language, topic) of tokens.  Raking
scales the cells until every margin has its target share at once; each document
of a cell is then sampled with the same calibrated probability.  A category with
fewer tokens than its share calls for is kept whole, and the others make up for
it, so that a rare source or language never thins out the rest.  All steps on
cells are joins and pre-aggregated sums, so neither many sources nor one that
holds most rows meets in a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import stored

MARGINS = ("source", "lang", "topic")

# Default powers that tokens are raised to for target shares: 1 leaves a margin as it is.
POWERS = {"source": 0.7, "lang": 0.7, "topic": 0.9}

# Topics in order of precedence, with signs that give them away.
TOPICS = {
    "licensing": ("licensed", "copyright", "Copyright", "warranty"),
    "contacts": ("@", "http://", "https://"),
    "markup": ("###", "***", "%%%", "&&&"),
}


def topic(text: Column) -> Column:
    """First topic of which a sign occurs in the text, else ``general``."""
    found = [(name, reduce(Column.__or__, [F.contains(text, F.lit(s)) for s in signs])) for name, signs in TOPICS.items()]
    return reduce(lambda rest, x: F.when(x[1], x[0]).otherwise(rest), reversed(found), F.lit("general"))


def token_count(text: Column) -> Column:
    """Words of a text, the measure that the mix is balanced in."""
    return F.size(F.array_remove(F.split(text, r"[ \t-\r]+"), "")).cast("double")


def with_margins(docs: DataFrame) -> DataFrame:
    """Hash of each row and its cell.  A null source or language counts as an
    empty one, a null text as one without words."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
                       topic(text).alias("topic"), token_count(text).alias("tokens"))


def tempered_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares proportional to each category's tokens to a power below 1,
    which lifts small categories and damps large ones.  All are 0 in a corpus without
    words."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("_w"))
    total = sums.agg(F.sum("_w").alias("_all"))
    return sums.crossJoin(F.broadcast(total)).select(margin, F.coalesce(F.try_divide("_w", "_all"), F.lit(0.0)).alias("target"))


def reachable_targets(cells: DataFrame, targets: dict[str, DataFrame], tokens: float | None = None) -> dict[str, DataFrame]:
    """``targets`` as shares of the corpus that it can give without repeating documents.

    They add up to ``tokens`` in every margin.  A category that has less than
    its share of them gives all it has, and the others fill the gap in
    proportion to their targets.  Without ``tokens`` as many stay as when each
    category is cut to its share of the corpus at most.
    """
    sums = stored(reduce(DataFrame.unionByName, [
        cells.groupBy(m).agg(F.sum("tokens").alias("has")).join(target, m, "left")
        .select(F.lit(m).alias("margin"), F.col(m).alias("category"), "has", F.coalesce("target", F.lit(0.0)).alias("target"))
        for m, target in targets.items()]), "margins")
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    scale = dict.fromkeys(targets, total if tokens is None else min(tokens, total))

    def wanted() -> Column:
        scales = F.create_map(*[F.lit(x) for pair in scale.items() for x in pair])
        return F.col("target") * scales[F.col("margin")]

    def margins(*sums_of: Column) -> list:  # one row per margin
        return sums.groupBy("margin").agg(*sums_of).collect()

    most = F.least("has", wanted()) if tokens is None else F.when(F.col("target") > 0, F.col("has")).otherwise(0.0)
    kept = min([r["most"] for r in margins(F.sum(most).alias("most"))] + [total if tokens is None else tokens])
    while True:
        spent = wanted() >= F.col("has")
        found = {r["margin"]: (kept - r["spent"]) / r["open"] for r in margins(
            F.sum(F.when(spent, F.col("has")).otherwise(0.0)).alias("spent"),
            F.sum(F.when(spent, 0.0).otherwise(F.col("target"))).alias("open")) if r["open"] > 0}
        if all(abs(found[m] - scale[m]) <= 1e-9 * total for m in found):
            break
        scale |= found
    share = F.least("has", wanted()) / F.lit(total or 1.0)
    return {m: sums.where(F.col("margin") == m).select(F.col("category").alias(m), share.alias("target")) for m in targets}


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.005, most_turns: int = 50,
         highest: float = float("inf")) -> DataFrame:
    """``cells`` with a ``factor``, at most ``highest``, under which every margin
    has its target share.

    ``targets`` has a table (category, ``target``) for each margin.  A category
    without a target share gets factor 0.  Ends when no share is further from
    its target than ``tolerance`` of it.  Where the targets contradict each other,
    it ends when a turn over all margins no longer moves a factor, or after
    ``most_turns`` turns.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    raked = cells.withColumn("factor", F.lit(1.0))
    for margin, target in targets.items():  # joined once, so that a turn has one small join for each margin
        raked = raked.join(target.select(margin, F.col("target").alias(f"_target_{margin}")), margin, "left")
    factor = F.least("factor", F.lit(highest))
    for turn in range(most_turns):
        raked = raked.withColumn("_off", F.lit(0.0)).withColumn("_before", factor)
        for margin in targets:
            now = raked.groupBy(margin).agg(F.sum(F.col("tokens") * factor).alias("_now"), F.sum("tokens").alias("_has"),
                                            F.sum(F.when(F.col("factor") >= highest, F.col("tokens") * factor).otherwise(0.0)).alias("_fixed"),
                                            F.min(F.when(F.col("factor") > 0, F.col("factor"))).alias("_least"),
                                            F.max(f"_target_{margin}").alias("_target"))
            wanted = F.coalesce("_target", F.lit(0.0)) * total
            ratio = F.when(F.col("_now") > 0, wanted / F.col("_now")).otherwise(0.0)
            # cells at the highest factor can't rise, so the others take up the difference; later turns
            # take the plain ratio, which can't overshoot where targets contradict each other
            free = F.col("_now") - F.col("_fixed")
            able = F.lit(turn < 10) & (wanted > F.col("_fixed")) & (free > F.col("_now") * 1e-9)
            # a category that is wanted whole needs the highest factor in each of its cells
            whole = wanted >= F.col("_has") * F.lit(highest * (1 - 1e-9))
            step = now.select(margin, ratio.alias("_ratio"),
                              F.when(whole & (ratio > 0), F.greatest(F.lit(1.0), F.lit(highest) / F.col("_least")))
                              .when(able, (wanted - F.col("_fixed")) / free).otherwise(ratio).alias("_step"))
            # written after each margin: the next one reads it twice, and plans would double with every margin
            raked = stored(raked.join(step, margin)
                           .withColumn("factor", F.col("factor") * F.col("_step"))
                           .withColumn("_off", F.greatest("_off", F.when(F.col("_ratio") > 0, F.abs(F.col("_ratio") - 1)).otherwise(0.0)))
                           .drop("_step", "_ratio"), "raked-cells")
        off, moved = raked.agg(F.max("_off"), F.max(F.when(F.col("_before") > 0, F.abs(factor / F.col("_before") - 1)))).first()
        raked = raked.drop("_off", "_before")
        if (off or 0.0) <= tolerance or (moved or 0.0) <= tolerance / 10:
            break
    return raked.withColumn("factor", factor).drop(*[f"_target_{m}" for m in targets])


def sampling_rates(docs: DataFrame, targets: dict[str, DataFrame] | None = None, powers: dict[str, float] = POWERS,
                   tokens: float | None = None) -> DataFrame:
    """Sampling probability ``rate`` of every cell of the corpus.

    No document is repeated: categories too small for their share are kept
    whole.  The fewer ``tokens`` are wanted, the closer the mix comes to the
    targets.  Without ``targets`` all margins get tempered ones.
    """
    cells = stored(with_margins(docs).groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")),
                   "cells")
    wanted = reachable_targets(cells, targets or {m: tempered_targets(cells, m, powers[m]) for m in MARGINS}, tokens)
    raked = rake(cells, wanted, highest=1.0)
    return raked.withColumn("rate", F.when(F.col("tokens") > 0, F.col("factor")).otherwise(0.0))


def draw(seed: int) -> Column:
    """A number from 0 to 1 that depends only on a row and the seed, so that a
    task that runs again draws the same rows."""
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11)
    return bits / F.lit(float(1 << 53))


def mix_to_targets(docs: DataFrame, targets: dict[str, DataFrame] | None = None, powers: dict[str, float] = POWERS,
                   seed: int = 7, tokens: float | None = None) -> DataFrame:
    """Documents sampled so that tokens by source, language and topic have their
    target shares, as far as the corpus can give them; columns are those of
    ``docs``.  Equal rows share their draw."""
    rates = sampling_rates(docs, targets, powers, tokens).select(*[F.col(m).alias(f"_{m}") for m in MARGINS], "rate")
    text = F.coalesce(docs["text"], F.lit(""))
    same_cell = ((F.coalesce(docs["source"], F.lit("")) == rates["_source"])
                 & (F.coalesce(docs["lang"], F.lit("")) == rates["_lang"]) & (topic(text) == rates["_topic"]))
    return docs.join(rates, same_cell & (draw(seed) < rates["rate"]), "left_semi")


def mixing_report(docs: DataFrame, targets: dict[str, DataFrame] | None = None, powers: dict[str, float] = POWERS,
                  seed: int = 7, tokens: float | None = None) -> DataFrame:
    """Every row's ``doc_id``, cell, ``tokens``, sampling ``rate`` and whether it
    is ``sampled``.  Rows without words have rate 0."""
    rates = sampling_rates(docs, targets, powers, tokens).select(*MARGINS, "rate")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
                       topic(text).alias("topic"), token_count(text).alias("tokens"), draw(seed).alias("draw"))
    return (rows.join(rates, list(MARGINS))
            .select("doc_id", *MARGINS, F.col("tokens").cast("long").alias("tokens"), "rate",
                    (F.col("draw") < F.col("rate")).alias("sampled")))
