"""Mixing sources to target weights.

Every document gets a hash-random position within its source. Running word counts over these
positions find, for each source, the position at which its budget is used up. A source whose
budget exceeds its size is repeated: whole epochs first, then the part up to the cut.

The running counts are summed in three levels (4,096 ranges of positions, 4,096 ranges within
the one that holds the cut, then its documents), so no task orders a whole source, however
large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinionflow.llm.storage import BLANKS, landed, stored, text_or_empty

#: Weights dealt to the sources in the order of their names, over and over.
WEIGHT_CYCLE = (5, 2, 1)
#: How often the mix may repeat a document.
MAX_EPOCHS = 3
#: Bits of a position below those that number its range, per level.
RANGE_BITS = (52, 40)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{BLANKS}]+")).cast("long")


def position(seed: int) -> Column:
    """A document's random place within its source; the same in every run."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def cycled_weights(sizes: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """Adds ``weight``: ``cycle`` dealt to the sources by code point of their names, null last.

    The window without keys sorts one row per source name, not documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sizes.withColumn("weight", F.get(weights, place % len(cycle)))


def mixture_targets(weighted: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target``: the words that each source gives to a mix as large as all sources.

    Targets are in proportion to ``weight`` but never above ``max_epochs`` times the source's
    size; what a source can't give is shared among the others by weight. That is, all targets
    are ``least(cap, weight * level)`` with one common level. With sources in the order of
    cap per weight, the level that follows from taking the sources before a given one as capped
    is highest at the right one.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    return (weighted
            .withColumn("level", left / F.sum("weight").over(onwards))
            .withColumn("target", F.least(cap, F.col("weight") * F.max("level").over(everything)))
            .drop("level"))


def _holding_cut(parts: DataFrame, within: list[str], key: str) -> DataFrame:
    """The row of each group in whose ``words`` the budget ``rest`` runs out, by running sums in
    the order of ``key``; its ``rest`` is what remains for it."""
    running = Window.partitionBy(*within).orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.col("until") - F.col("words")
    return (parts.withColumn("until", F.sum("words").over(running))
            .where((before < F.col("rest")) & (F.col("rest") <= F.col("until")))
            .withColumn("rest", F.col("rest") - before)
            .drop("until"))


def budget_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole ``epochs``, the position ``cut`` at which the last, partial one ends,
    the words ``rest`` still taken there and the words ``cut_words`` that lie there.

    ``sized`` has a row ``(source, words, position)`` per document.
    """
    size = F.col("source_size")
    epochs = F.when(size > 0, F.floor(F.col("target") / size)).otherwise(F.lit(0)).cast("long")
    budgets = (targets.withColumn("epochs", epochs)
               .withColumn("rest", F.round(F.col("target") - F.col("epochs") * size).cast("long")))
    high, low = RANGE_BITS
    fine = (sized.groupBy("source", F.shiftright("position", low).alias("fine"))
            .agg(F.sum("words").alias("words"))
            .withColumn("coarse", F.shiftright("fine", high - low)))
    coarse = fine.groupBy("source", "coarse").agg(F.sum("words").alias("words"))

    def same(left: DataFrame, right: DataFrame, *keys: str) -> Column:
        match = left["source"].eqNullSafe(right["source"])
        for key in keys:
            match = match & (left[key] == right[key])
        return match

    rest = budgets.select("source", "rest")
    first = _holding_cut(coarse.join(rest, same(coarse, rest)).select(coarse["*"], "rest"), ["source"], "coarse")
    first = first.select("source", "coarse", "rest")
    second = _holding_cut(fine.join(first, same(fine, first, "coarse")).select(fine["*"], "rest"), ["source"], "fine")
    second = second.select("source", "fine", "rest")
    rows = sized.withColumn("fine", F.shiftright("position", low))
    rows = (rows.join(second, same(rows, second, "fine")).select(rows["*"], "rest")
            .groupBy("source", "position", "rest").agg(F.sum("words").alias("words")))
    third = _holding_cut(rows, ["source"], "position").select(
        "source", F.col("position").alias("cut"), "rest", F.col("words").alias("cut_words"))
    return budgets.drop("rest").join(third, same(budgets, third), "left").select(
        budgets["source"], "source_size", "target", "epochs", "cut", "rest", "cut_words")


def partial_words() -> Column:
    """Words that the last, partial epoch takes of a document. Documents with one and the same
    position (repeated rows) share what is left there in proportion to their size."""
    return (F.when(F.col("position") < F.col("cut"), F.col("words"))
            .when(F.col("position") == F.col("cut"), F.expr("words * rest div cut_words"))
            .otherwise(F.lit(0).cast("long")))


def _sized(docs: DataFrame, seed: int, *more: Column) -> DataFrame:
    words = F.coalesce(word_count(F.col("text")), F.lit(0)).cast("long")
    return docs.select(*more, "source", position(seed).alias("position"), words.alias("words"))


def _with_shares(sized: DataFrame, docs: DataFrame, cycle: Sequence[float], max_epochs: int) -> DataFrame:
    """``docs`` (sized rows, too) with the cut of its source and ``partial``."""
    sizes = sized.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = stored(mixture_targets(cycled_weights(sizes, cycle), max_epochs), "mix-targets")
    cuts = stored(budget_cuts(sized, targets).withColumnRenamed("source", "cut_source"), "mix-cuts")
    return (docs.join(cuts, docs["source"].eqNullSafe(cuts["cut_source"])).drop("cut_source")
            .withColumn("partial", partial_words()))


def mixture(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE, max_epochs: int = MAX_EPOCHS,
            seed: int = 0) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns a row
    per row of ``docs``: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (its source's), ``epochs`` (times taken whole), ``partial`` (words taken once more) and
    ``taken`` (all words taken, repeats counted).

    A null text has no words, documents without a source form a source of their own, and an
    empty table gives no rows.
    """
    sized = stored(_sized(docs, seed, F.col("doc_id")), "mix-sizes")
    return _with_shares(sized, sized, cycle, max_epochs).select(
        "doc_id", "source", F.col("words").alias("size"), "source_size", "target", "epochs", "partial",
        (F.col("words") * F.col("epochs") + F.col("partial")).alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word."""
    ends = f"(?<=[^{BLANKS}])(?=[{BLANKS}])"
    return F.array_join(F.slice(F.split(text, ends), F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE, max_epochs: int = MAX_EPOCHS,
                    seed: int = 0) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time a document is taken; the
    one on a source's cut ends after the words that the budget still allows. Documents without
    words are not part of a mix. The texts are not shuffled: each is held against the cut of its
    source.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    shares = _with_shares(stored(_sized(docs, seed), "mix-sizes"), _sized(docs, seed, row), cycle, max_epochs)
    copies = (F.col("epochs") + (F.col("partial") > 0).cast("long")).cast("int")
    cut = (F.col("copy") > F.col("epochs")) & (F.col("partial") < F.col("words"))
    text = F.when(cut, first_words(F.col("doc.text"), F.col("partial"))).otherwise(F.col("doc.text"))
    return (shares.where((F.col("words") > 0) & (copies > 0))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
            .select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources at weights 5, 2, 1, ..."""
    return mixture(landed(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
