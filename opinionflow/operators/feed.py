"""The landed social feed and keyword rules.

A feed line is ``{"data": {"id", "text"}, "matching_rules": [...]}``, an
empty keep-alive, or junk. Keyword rules are installed as whole sets; a
newer set replaces the older one from its ``set_at`` on. A post matches a
rule when every word of the rule occurs among the post's words.

Matching is an equi-join on (rule_set, word): post words are exploded, rule
words are a small table (broadcast only after its size is checked, else a
shuffle join that adaptive execution splits when a common word is skewed).
The rule set active at a post's arrival is found with an equi-join on the
arrival day against the days each set was active, so no range join or
cross product is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinionflow.functions import records as R
from opinionflow.functions.text import distinct_words
from opinionflow.functions.times import stamp

# Largest rule-word table that is broadcast to every task.
RULE_BROADCAST_ROWS = 1_000_000

KEEPALIVE_PATTERN = r"(?U)^\s*$"


def lines_once(lines: DataFrame) -> DataFrame:
    """One row per line_no.

    Rows sharing a line_no are identical copies, so a plain ``distinct``
    (a hash aggregate on the row) keeps exactly one of each.
    """
    return lines.distinct()


def classify(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the post's ``id`` and ``text`` to feed lines.

    status, first that applies: keepalive (empty or white space only),
    bad_json (not one JSON object), no_data (no object ``data``), no_id,
    no_text (missing or null), else ok. The line is parsed once; ``id`` and
    ``text`` are read as strings (a number id becomes its digits).
    """
    staged = R.with_object(lines, "_obj", F.col("line"))
    staged = staged.withColumn("_data", R.as_object(R.member(F.col("_obj"), "data")))
    data = F.col("_data")
    status = (F.when(F.regexp_like(F.col("line"), F.lit(KEEPALIVE_PATTERN)), F.lit("keepalive"))
              .when(F.col("_obj").isNull(), F.lit("bad_json"))
              .when(data.isNull(), F.lit("no_data"))
              .when(~R.has_value(data, "id"), F.lit("no_id"))
              .when(~R.has_value(data, "text"), F.lit("no_text"))
              .otherwise(F.lit("ok")))
    return staged.select(*lines.columns, status.alias("status"),
                         R.text_member(data, "id").alias("id"), R.text_member(data, "text").alias("text"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """``line_no, received_at, line, status, id, text`` for each distinct line."""
    return classify(lines_once(lines))


def ingest_rows(classified: DataFrame) -> DataFrame:
    """Posts lifted from ok lines: ``line_no, id, text, timestamp, received_at``.

    ``timestamp`` is the arrival stamp (received_at in UTC, whole seconds).
    """
    ok = R.where_parsed(classified.select("line_no", "id", "text", "received_at", "status"),
                        F.col("status") == "ok")
    return ok.select("line_no", "id", "text", stamp(F.col("received_at")).alias("timestamp"), "received_at")


def line_rejects(classified: DataFrame) -> DataFrame:
    """Lines that are neither ok nor keep-alives, with the reason."""
    bad = R.where_parsed(classified.select("line_no", "received_at", "line", "status"),
                         ~F.col("status").isin("ok", "keepalive"))
    return bad.select("line_no", "received_at", "line", F.col("status").alias("reason"))


def rule_words(rules: DataFrame) -> DataFrame:
    """Rules with normalised words, effective tag and validation status.

    status: ``no_words``, ``repeat`` (an earlier rule_id of the same set has
    the same words) or ``ok``. The repeat test groups by (rule_set, words);
    a group holds copies of one rule, so no group is large.
    """
    r = rules.select("rule_id", "rule_set", "set_at", "value",
                     distinct_words(F.col("value")).alias("words"),
                     F.coalesce(F.col("tag"), F.trim(F.col("value"))).alias("tag"))
    first = F.min("rule_id").over(Window.partitionBy("rule_set", "words"))
    status = (F.when(F.size("words") == 0, F.lit("no_words"))
              .when(F.col("rule_id") > first, F.lit("repeat"))
              .otherwise(F.lit("ok")))
    return r.withColumn("status", status)


def latest_rule_set(rules: DataFrame) -> int | None:
    """The rule_set installed last (a single value)."""
    row = (rules.select("rule_set", "set_at")
           .orderBy(F.col("set_at").desc(), F.col("rule_set").desc()).first())
    return None if row is None else int(row["rule_set"])


def rule_set_periods(rules: DataFrame) -> DataFrame:
    """``rule_set, set_at, until``: when each set was active (until null = still).

    One row per installed set; sets are few, so they are ordered together.
    """
    sets = rules.groupBy("rule_set").agg(F.min("set_at").alias("set_at"))
    w = Window.orderBy("set_at", "rule_set")
    return sets.withColumn("until", F.lead("set_at").over(w))


def with_active_set(posts: DataFrame, rules: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Attach ``rule_set``: the set with the latest set_at at or before arrival.

    Each closed period of a set is spread over the UTC days it touches; the
    last set's period is open, so arrivals after its first day are mapped to
    that day. Posts then join on their (capped) arrival day and keep the one
    period that contains them; posts before the first set get none and are
    dropped. The day table is bounded by the rules' own time span.
    """
    periods = rule_set_periods(rules).persist()
    last_day = periods.agg(F.max(F.to_date("set_at"))).first()[0]
    if last_day is None:
        periods.unpersist()
        return posts.withColumn("rule_set", F.lit(None).cast("long")).limit(0)
    end = F.coalesce(F.col("until"), F.col("set_at"))
    days = periods.select("rule_set", "set_at", "until",
                          F.explode(F.sequence(F.to_date("set_at"), F.to_date(end))).alias("_day"))
    t = F.col(time_col)
    capped = F.least(F.to_date(t), F.lit(last_day))
    joined = posts.withColumn("_day", capped).join(_maybe_broadcast(days, RULE_BROADCAST_ROWS), "_day")
    return (joined.where((t >= F.col("set_at")) & (F.col("until").isNull() | (t < F.col("until"))))
            .drop("_day", "set_at", "until"))


def _maybe_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven small."""
    return F.broadcast(df) if df.count() <= max_rows else df


def rule_matches(posts: DataFrame, rules: DataFrame, key: str = "line_no",
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Each rule that each post matches: ``key, carry..., rule_set, rule_id, tag``.

    ``posts`` needs ``key``, ``rule_set`` and ``text``; ``rules`` are raw
    match_rules rows. Rules without words are ignored. ``carry`` names small
    per-post columns to keep (they ride along as grouping keys, so no join
    back to the posts is needed).
    """
    r = rule_words(rules).where(F.size("words") > 0)
    rw = r.select("rule_set", "rule_id", "tag", F.size("words").alias("n_words"),
                  F.explode("words").alias("word"))
    rw = _maybe_broadcast(rw, RULE_BROADCAST_ROWS)
    keys = [key, *carry]
    pw = posts.select(*keys, "rule_set", F.explode(distinct_words(F.col("text"))).alias("word"))
    hits = pw.join(rw, ["rule_set", "word"])
    return (hits.groupBy(*keys, "rule_set", "rule_id", "tag", "n_words")
            .agg(F.count(F.lit(1)).alias("n_hit"))
            .where(F.col("n_hit") == F.col("n_words")).drop("n_words", "n_hit"))


def match_tags(posts: DataFrame, rules: DataFrame, key: str = "line_no",
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Tags of the rules each post matches: ``key, carry..., rule_set, tags``.

    A post matching several rules (see :func:`rule_matches`) appears once, with
    its sorted distinct tags.
    """
    return (rule_matches(posts, rules, key, carry).groupBy(key, *carry, "rule_set")
            .agg(F.array_sort(F.collect_set("tag")).alias("tags")))


# Per-post columns carried through matching.
MATCH_CARRY = ("id", "received_at", "timestamp")


def filter_by_rules(posts: DataFrame, rules: DataFrame, rule_set: int | None = None) -> DataFrame:
    """Posts matching one rule set (default: the latest), with their tags.

    Returns ``line_no, id, received_at, timestamp, rule_set, tags``.
    """
    chosen = latest_rule_set(rules) if rule_set is None else rule_set
    one = rules.where(F.col("rule_set") == F.lit(chosen))
    p = posts.withColumn("rule_set", F.lit(chosen).cast("long"))
    return match_tags(p, one, carry=_carry(posts))


def filter_by_active_rules(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Posts matching the rule set active at their arrival, with their tags.

    Returns ``line_no, id, received_at, timestamp, rule_set, tags``.
    """
    return match_tags(with_active_set(posts, rules), rules, carry=_carry(posts))


def _carry(posts: DataFrame) -> tuple[str, ...]:
    return tuple(c for c in MATCH_CARRY if c in posts.columns)


def daily_tag_counts(matched: DataFrame) -> DataFrame:
    """Matching posts and distinct post ids per (arrival day, tag)."""
    per_tag = matched.select(F.to_date("received_at").alias("day"), "id",
                             F.explode("tags").alias("tag"))
    return per_tag.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("n_posts"),
                                            F.countDistinct("id").alias("n_ids"))


def reported_posts(lines: DataFrame) -> DataFrame:
    """Posts whose line lists the rules that the feed service matched.

    Returns ``line_no, received_at, text`` and ``reported``, the distinct ids in
    ``matching_rules`` as strings. Lines without that list, or without a post's
    id and text, are left out.
    """
    staged = R.with_object(lines_once(lines), "_obj", F.col("line"))
    data = R.as_object(R.member(F.col("_obj"), "data"))
    entries = F.try_variant_get(F.col("_obj"), "$.matching_rules", "array<variant>")
    ids = F.transform(entries, lambda entry: F.try_variant_get(entry, "$.id", "string"))
    posts = staged.select("line_no", "received_at", R.has_value(data, "id").alias("_id"),
                          R.text_member(data, "text").alias("text"), F.array_distinct(ids).alias("reported"))
    usable = F.col("_id") & F.col("text").isNotNull() & F.col("reported").isNotNull()
    return R.where_parsed(posts, usable).drop("_id")


def match_agreement(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule, the posts matched by the service and by our own matching.

    ``posts`` come from :func:`reported_posts`. Both kinds of matches are brought
    to one row per (post, rule) and then counted, so a rule that matches a large
    share of all posts costs one row per task. Returns ``rule_id, rule_set,
    n_both, n_service_only, n_own_only``, zeros for rules without a match.
    """
    named = F.explode("reported").alias("named")
    service = (posts.select("line_no", named).withColumn("rule_id", F.col("named").try_cast("long"))
               .where(F.col("rule_id").cast("string") == F.col("named"))
               .select("line_no", "rule_id", F.lit(1).alias("service"), F.lit(0).alias("own")))
    own = (rule_matches(with_active_set(posts.drop("reported"), rules), rules)
           .select("line_no", "rule_id", F.lit(0).alias("service"), F.lit(1).alias("own")))
    pairs = (service.unionByName(own).groupBy("line_no", "rule_id")
             .agg(F.max("service").alias("service"), F.max("own").alias("own")))
    counts = pairs.groupBy("rule_id").agg(
        F.sum(F.col("service") * F.col("own")).alias("n_both"),
        F.sum(F.col("service") * (1 - F.col("own"))).alias("n_service_only"),
        F.sum(F.col("own") * (1 - F.col("service"))).alias("n_own_only"))
    return rules.select("rule_id", "rule_set").join(counts, "rule_id", "left").fillna(
        0, ["n_both", "n_service_only", "n_own_only"])
