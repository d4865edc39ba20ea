"""Jobs over the landed feed and the keyword rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.functions.records import encode_post
from opinionflow.operators import feed as FD
from opinionflow.operators import model as M
from opinionflow.operators.near_misses import near_misses
from opinionflow.operators.rule_sets import suggested_sets
from opinionflow.plans.bucket_sql import stand_in_margins_ctes
from opinionflow.plans.common import materialize, materialized_in, output_dir, table
from opinionflow.schemas import RAW_TOPIC
from opinionflow.session import join_path, run_dir
from opinionflow.sources.topic import append_log


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "feed_lines")


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "match_rules")


def feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of ok feed lines: ``line_no, id, text, timestamp, received_at``."""
    return FD.ingest_rows(FD.classify_lines(_lines(spark, tables_dir)))


def feed_line_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of each distinct feed line; bad lines go to ``quarantine/``."""
    out = output_dir(spark, out_dir, "feed_line_validate")
    classified = materialize(FD.classify_lines(_lines(spark, tables_dir)), join_path(out, "classified"))
    FD.line_rejects(classified).write.mode("errorifexists").parquet(join_path(out, "quarantine"))
    return classified.select("line_no", "status")


def raw_topic_records(posts: DataFrame) -> DataFrame:
    """Posts as unkeyed raw-topic records in line order (offset = line_no)."""
    return posts.select(
        F.lit(None).cast("binary").alias("key"),
        encode_post(F.col("id"), F.col("text"), F.col("timestamp")).alias("value"),
        F.lit(RAW_TOPIC).alias("topic"), F.lit(0).alias("partition"),
        F.col("line_no").alias("offset"), F.col("received_at").alias("timestamp"))


def feed_to_topic_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lift posts from feed lines, publish them to the raw topic, reject the rest.

    Output folder: ``topic/`` (the raw topic log) and ``rejects/``. Returns
    ``line_no, id, text, timestamp``.
    """
    out = output_dir(spark, out_dir, "feed_to_topic_ingest")
    classified = materialize(FD.classify_lines(_lines(spark, tables_dir)), join_path(out, "classified"))
    FD.line_rejects(classified).write.mode("errorifexists").parquet(join_path(out, "rejects"))
    posts = FD.ingest_rows(classified)
    append_log(raw_topic_records(posts), join_path(out, "topic"))
    return posts.select("line_no", "id", "text", "timestamp")


def keyword_rule_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.rule_words(_rules(spark, tables_dir)).select("rule_id", "rule_set", "words", "status")


def keyword_rule_filter(spark: SparkSession, tables_dir: str, rule_set: int | None = None) -> DataFrame:
    """Posts matching one rule set (default: the latest installed)."""
    matched = FD.filter_by_rules(feed_posts(spark, tables_dir), _rules(spark, tables_dir), rule_set)
    return matched.select("line_no", "id", "tags")


def active_rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.filter_by_active_rules(feed_posts(spark, tables_dir), _rules(spark, tables_dir))


def rule_set_asof_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts matching the rule set active when each arrived."""
    return active_rule_matches(spark, tables_dir).select("line_no", "id", "rule_set", "tags")


def keyword_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.daily_tag_counts(active_rule_matches(spark, tables_dir))


def rule_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does our keyword matching agree with the matches that the feed service reported?"""
    posts = materialize(FD.reported_posts(_lines(spark, tables_dir)), run_dir(spark, "rule_match_audit"))
    return FD.match_agreement(posts, _rules(spark, tables_dir))


def rule_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of words that are common in matching posts and that no keyword rule asks for yet."""
    work = run_dir(spark, "rule_suggestions")
    posts = materialize(feed_posts(spark, tables_dir), join_path(work, "feed"))
    rules = _rules(spark, tables_dir)
    return suggested_sets(posts, FD.filter_by_active_rules(posts, rules), rules, materialized_in(work))


def rule_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that miss a keyword rule by one misspelled word: what do the rules lose, and which spellings are missing?"""
    return near_misses(feed_posts(spark, tables_dir), _rules(spark, tables_dir), materialized_in(run_dir(spark, "rule_near_misses")))


def tag_sentiment_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily posts per tag and class, scored with the fixed stand-in weights."""
    posts = feed_posts(spark, tables_dir)
    matched = FD.filter_by_active_rules(posts, _rules(spark, tables_dir))
    texts = posts.select("line_no", "text").join(matched.select("line_no"), "line_no", "left_semi")
    scored = M.weights_margin(texts, ["line_no"], "text", M.rule_weights(spark))
    per_tag = (matched.join(scored, "line_no")
               .select(F.to_date("received_at").alias("day"), F.explode("tags").alias("tag"),
                       "prediction"))
    return per_tag.groupBy("day", "tag", "prediction").agg(F.count(F.lit(1)).alias("n"))


def feed_to_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      model_path: str | None = None) -> DataFrame:
    """The whole flow in one batch job, ending with the share panel.

    Feed lines become raw-topic posts (``raw/``), are relayed into envelopes
    (``wrapped/``), unwrapped and parsed; the first post of each id in line
    order is scored with the saved classifier and stored if its id is new
    (``store/`` holds the new documents; ``scored_docs`` is read in place). Rejects of every hop land in
    ``rejects/<hop>/``. Returns ``prediction, n_posts, pct`` over the store.
    """
    from opinionflow.operators import reports as RP
    from opinionflow.operators import topics as TP
    from opinionflow.plans.common import sentiment_model
    from opinionflow.sources.store import as_documents, document_store
    from opinionflow.sources.topic import read_log

    out = output_dir(spark, out_dir, "feed_to_dashboard")
    classified = materialize(FD.classify_lines(_lines(spark, tables_dir)), join_path(out, "classified"))
    FD.line_rejects(classified).write.mode("errorifexists").parquet(join_path(out, "rejects", "feed"))
    append_log(raw_topic_records(FD.ingest_rows(classified)), join_path(out, "raw"))
    raw = read_log(spark, join_path(out, "raw"))
    (raw.where(F.col("value").isNull()).select("partition", "offset", F.lit("tombstone").alias("reason"))
     .write.mode("errorifexists").parquet(join_path(out, "rejects", "relay")))
    append_log(TP.envelope_records(raw), join_path(out, "wrapped"))
    wrapped = read_log(spark, join_path(out, "wrapped"))
    TP.wrapped_rejects(wrapped).write.mode("errorifexists").parquet(join_path(out, "rejects", "wrapped"))
    first = TP.first_arrivals(TP.wrapped_posts(wrapped), ["partition", "offset"])
    model = sentiment_model(spark, tables_dir, model_path)
    store = document_store(spark, join_path(out, "store"), base=table(spark, tables_dir, "scored_docs"))
    docs = as_documents(M.score(model, first.select("id", "text", "timestamp")))
    store.insert_if_absent(docs, store.new_run())
    return RP.share(RP.flatten(store.read()))


# Reference SQL (DuckDB, tables as views) for the feed jobs.

FEED_LINE_VALIDATE_SQL = """
WITH lines AS (SELECT DISTINCT line_no, line FROM feed_lines)
SELECT line_no,
       CASE WHEN regexp_full_match(line, '\\s*') THEN 'keepalive'
            WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'bad_json'
            WHEN json_type(json_extract(line, '$.data')) IS DISTINCT FROM 'OBJECT' THEN 'no_data'
            WHEN json_extract(line, '$.data.id') IS NULL OR json_type(json_extract(line, '$.data.id')) = 'NULL'
                 THEN 'no_id'
            WHEN json_extract(line, '$.data.text') IS NULL
                 OR json_type(json_extract(line, '$.data.text')) = 'NULL' THEN 'no_text'
            ELSE 'ok' END AS status
FROM lines
"""

KEYWORD_RULE_VALIDATE_SQL = """
WITH w AS (
  SELECT rule_id, rule_set,
         list_sort(list_distinct(list_transform(regexp_extract_all(value, '[\\pL\\pN]+'), lambda x: lower(x))))
           AS words
  FROM match_rules
)
SELECT rule_id, rule_set, words,
       CASE WHEN len(words) = 0 THEN 'no_words'
            WHEN rule_id > min(rule_id) OVER (PARTITION BY rule_set, words) THEN 'repeat'
            ELSE 'ok' END AS status
FROM w
"""

# Posts of ok feed lines, each line_no once; ids and texts read as strings.
_FEED_POSTS_SQL = """
lines AS (SELECT DISTINCT line_no, received_at, line FROM feed_lines),
posts AS (
  SELECT line_no, received_at, json_extract_string(line, '$.data.id') AS id,
         json_extract_string(line, '$.data.text') AS text
  FROM lines
  WHERE NOT regexp_full_match(line, '\\s*') AND json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_type(json_extract(line, '$.data')) = 'OBJECT'
    AND coalesce(json_type(json_extract(line, '$.data.id')), 'NULL') <> 'NULL'
    AND coalesce(json_type(json_extract(line, '$.data.text')), 'NULL') <> 'NULL'
),
post_words AS (
  SELECT *, list_distinct(list_transform(regexp_extract_all(text, '[\\pL\\pN]+'), lambda x: lower(x))) AS words
  FROM posts
),
rules AS (
  SELECT rule_id, rule_set, set_at, coalesce(tag, trim(value)) AS tag,
         list_distinct(list_transform(regexp_extract_all(value, '[\\pL\\pN]+'), lambda x: lower(x))) AS words
  FROM match_rules
),
sets AS (SELECT DISTINCT rule_set, set_at FROM match_rules)"""

FEED_TO_TOPIC_INGEST_SQL = """
WITH """ + _FEED_POSTS_SQL + """
SELECT line_no, id, text, strftime(received_at, '%Y-%m-%dT%H:%M:%S') AS timestamp FROM posts
"""

KEYWORD_RULE_FILTER_SQL = """
WITH """ + _FEED_POSTS_SQL + """,
latest AS (SELECT rule_set FROM sets ORDER BY set_at DESC, rule_set DESC LIMIT 1)
SELECT p.line_no, p.id, list_sort(list_distinct(list(r.tag))) AS tags
FROM post_words p JOIN rules r
  ON r.rule_set = (SELECT rule_set FROM latest) AND len(r.words) > 0 AND list_has_all(p.words, r.words)
GROUP BY p.line_no, p.id
"""

_ACTIVE_MATCHES_SQL = """
active AS (
  SELECT p.*, (SELECT s.rule_set FROM sets s WHERE s.set_at <= p.received_at
               ORDER BY s.set_at DESC, s.rule_set DESC LIMIT 1) AS rule_set
  FROM post_words p
),
matches AS (
  SELECT a.line_no, a.id, a.received_at, a.text, a.rule_set, list_sort(list_distinct(list(r.tag))) AS tags
  FROM active a JOIN rules r
    ON r.rule_set = a.rule_set AND len(r.words) > 0 AND list_has_all(a.words, r.words)
  GROUP BY a.line_no, a.id, a.received_at, a.text, a.rule_set
)"""

RULE_SET_ASOF_FILTER_SQL = """
WITH """ + _FEED_POSTS_SQL + """,""" + _ACTIVE_MATCHES_SQL + """
SELECT line_no, id, rule_set, tags FROM matches
"""

KEYWORD_MATCH_COUNTS_SQL = """
WITH """ + _FEED_POSTS_SQL + """,""" + _ACTIVE_MATCHES_SQL + """
SELECT CAST(received_at AS DATE) AS day, tag, count(*) AS n_posts, count(DISTINCT id) AS n_ids
FROM matches, unnest(tags) AS u(tag) GROUP BY ALL
"""

TAG_SENTIMENT_TIMELINE_SQL = """
WITH """ + _FEED_POSTS_SQL + """,""" + _ACTIVE_MATCHES_SQL + """,
""" + stand_in_margins_ctes("matches", "line_no", "text") + """
SELECT CAST(m.received_at AS DATE) AS day, tag, s.prediction, count(*) AS n
FROM matches m JOIN scored s USING (line_no), unnest(m.tags) AS u(tag)
GROUP BY ALL
"""

RULE_MATCH_AUDIT_SQL = """
WITH """ + _FEED_POSTS_SQL + """,
listed AS (
  SELECT line_no, json_extract(line, '$.matching_rules') AS reported FROM lines
  WHERE json_valid(line) AND json_type(json_extract(line, '$.matching_rules')) = 'ARRAY'
),
service AS (
  SELECT DISTINCT line_no, json_extract_string(e, '$.id') AS rule_id
  FROM (SELECT line_no, unnest(json_extract(reported, '$[*]')) AS e FROM listed) JOIN posts USING (line_no)
),
own AS (
  SELECT p.line_no, CAST(r.rule_id AS VARCHAR) AS rule_id
  FROM post_words p JOIN listed USING (line_no) JOIN rules r
    ON r.rule_set = (SELECT s.rule_set FROM sets s WHERE s.set_at <= p.received_at
                     ORDER BY s.set_at DESC, s.rule_set DESC LIMIT 1)
   AND len(r.words) > 0 AND list_has_all(p.words, r.words)
),
pairs AS (
  SELECT coalesce(s.rule_id, o.rule_id) AS rule_id, s.line_no IS NOT NULL AS by_service, o.line_no IS NOT NULL AS by_us
  FROM service s FULL JOIN own o ON s.line_no = o.line_no AND s.rule_id = o.rule_id
)
SELECT m.rule_id, m.rule_set, count(*) FILTER (WHERE by_service AND by_us) AS n_both,
       count(*) FILTER (WHERE by_service AND NOT by_us) AS n_service_only,
       count(*) FILTER (WHERE by_us AND NOT by_service) AS n_own_only
FROM match_rules m LEFT JOIN pairs p ON p.rule_id = CAST(m.rule_id AS VARCHAR)
GROUP BY m.rule_id, m.rule_set
"""

RULE_NEAR_MISSES_SQL = """
WITH """ + _FEED_POSTS_SQL + """,
active AS (
  SELECT p.line_no, p.id, p.words, (SELECT s.rule_set FROM sets s WHERE s.set_at <= p.received_at
                                    ORDER BY s.set_at DESC, s.rule_set DESC LIMIT 1) AS rule_set
  FROM post_words p
),
pairs AS (
  SELECT a.*, r.rule_id, list_filter(r.words, lambda w: NOT list_contains(a.words, w)) AS missing
  FROM active a JOIN rules r ON r.rule_set = a.rule_set AND len(r.words) > 0
),
near AS (
  SELECT line_no, rule_id, id, missing[1] AS word,
         list_sort(list_filter(words, lambda w: levenshtein(w, missing[1]) = 1)) AS found
  FROM pairs WHERE len(missing) = 1
)
SELECT line_no, rule_id, id, word, found,
       line_no NOT IN (SELECT line_no FROM pairs WHERE len(missing) = 0) AS lost
FROM near WHERE len(found) > 0
"""

RULE_SUGGESTIONS_SQL = """
WITH """ + _FEED_POSTS_SQL + """,""" + _ACTIVE_MATCHES_SQL + """,
marked AS (SELECT line_no, words, line_no IN (SELECT line_no FROM matches) AS matching FROM post_words),
size AS (SELECT greatest(10, count(*) / 50.0) AS least FROM marked WHERE matching),
held AS (SELECT line_no, matching, unnest(words) AS word FROM marked),
common AS (
  SELECT line_no, matching, word FROM held
  WHERE word IN (SELECT word FROM held WHERE matching GROUP BY word HAVING count(*) >= (SELECT least FROM size))
),
word_sets AS (
  SELECT [a.word, b.word] AS words, a.matching FROM common a JOIN common b ON a.line_no = b.line_no AND a.word < b.word
  UNION ALL
  SELECT [a.word, b.word, c.word], a.matching
  FROM common a JOIN common b ON a.line_no = b.line_no AND a.word < b.word JOIN common c ON b.line_no = c.line_no AND b.word < c.word
)
SELECT s.words, count(*) FILTER (WHERE matching) AS n_posts, count(*) FILTER (WHERE NOT matching) AS n_other
FROM word_sets s GROUP BY s.words
HAVING count(*) FILTER (WHERE matching) >= (SELECT least FROM size)
   AND NOT EXISTS (SELECT 1 FROM rules r WHERE len(r.words) > 0 AND list_has_all(s.words, r.words))
"""
