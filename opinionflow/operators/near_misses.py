"""Posts that miss a keyword rule by one misspelled word.

Two words are one change apart if they are equal once a letter is deleted from one or both. Each word of
the rules, and each different word of the posts, is therefore listed with all that is left of it when one
letter is deleted. An equality join of the two lists finds the pairs, which are few, and the posts then
look up their words in them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinionflow.functions.text import distinct_words
from opinionflow.operators.feed import rule_words, with_active_set


def _remains(word: Column) -> Column:
    """``word`` itself and without each of its letters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda at: F.concat(
        F.substr(word, F.lit(1), at - 1), F.substr(word, at + 1)))
    return F.array_distinct(F.concat(F.array(word), shorter))


def like_words(words: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted, word, changes``: the rows of ``words`` that are a wanted word, or one change from it."""
    found = words.select("word", F.explode(_remains(F.col("word"))).alias("left"))
    sought = wanted.select(F.col("word").alias("wanted"), F.explode(_remains(F.col("word"))).alias("left"))
    pairs = found.join(sought, "left").select("wanted", "word").distinct()
    return pairs.withColumn("changes", F.levenshtein("wanted", "word")).where("changes < 2")


def near_misses(posts: DataFrame, rules: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Each post with each rule of its time that one changed word would let it match.

    ``posts`` has ``line_no, id, text, received_at``. Returns ``line_no, rule_id, id``, the missing ``word``,
    the words of the post that were ``found`` in its stead, and ``lost``: whether no other rule matches.
    """
    wanted = rule_words(rules).where(F.size("words") > 0).select(
        "rule_set", "rule_id", F.size("words").alias("n_words"), F.explode("words").alias("wanted"))
    active = with_active_set(posts, rules).select("line_no", "id", "rule_set", F.explode(distinct_words(F.col("text"))).alias("word"))
    active = stored(active, "words")
    pairs = like_words(active.select("word").distinct(), wanted.select(F.col("wanted").alias("word")).distinct())
    looked_up = stored(pairs.join(wanted, "wanted"), "pairs")
    exact = F.col("changes") == 0
    seen = active.join(looked_up, ["rule_set", "word"]).groupBy("line_no", "id", "rule_id", "n_words").agg(
        F.collect_set(F.when(exact, F.col("wanted"))).alias("present"), F.collect_set(F.when(~exact, F.struct("wanted", "word"))).alias("near"))
    seen = stored(seen, "matches")
    missing = F.filter("near", lambda pair: ~F.array_contains("present", pair["wanted"]))
    matched = seen.where(F.size("present") == F.col("n_words")).select("line_no").distinct().withColumn("matched", F.lit(True))
    near = seen.where(F.size("present") == F.col("n_words") - 1).withColumn("near", missing).where(F.size("near") > 0)
    return near.join(matched, "line_no", "left").select(
        "line_no", "rule_id", "id", F.col("near")[0]["wanted"].alias("word"),
        F.array_sort(F.transform("near", lambda pair: pair["word"])).alias("found"), F.col("matched").isNull().alias("lost"))
