"""Dashboard and export jobs over the store of scored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinionflow.operators import model as M
from opinionflow.operators import reports as RP
from opinionflow.operators import reposts, trends
from opinionflow.operators.corpus import corpus_tokens
from opinionflow.operators.shifts import opinion_shifts
from opinionflow.plans.common import materialize, materialized_in, output_dir, table
from opinionflow.plans.corpus import _CORPUS_ROWS_SQL
from opinionflow.session import checkpoint_dir, join_path, new_version
from opinionflow.sources.store import UniqueTable
from opinionflow.functions.text import tokenize
from opinionflow.plans.bucket_sql import stand_in_margins_ctes, token_buckets_ctes, tokens_sql


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.flatten(table(spark, tables_dir, "scored_docs"))


def sentiment_share_report(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return RP.share(RP.in_range(_docs(spark, tables_dir), start, end))


def sentiment_timeline_report(spark: SparkSession, tables_dir: str, width_s: int = 3600,
                              start=None, end=None) -> DataFrame:
    return RP.timeline(RP.in_range(_docs(spark, tables_dir), start, end), width_s)


def prediction_histogram(spark: SparkSession, tables_dir: str, width: float = 1.0) -> DataFrame:
    return RP.histogram(_docs(spark, tables_dir), width)


def auto_interval_timeline(spark: SparkSession, tables_dir: str, max_buckets: int = 100,
                           start=None, end=None) -> DataFrame:
    return RP.auto_interval_timeline(_docs(spark, tables_dir), max_buckets, start, end)


def sentiment_share_by_bucket(spark: SparkSession, tables_dir: str, width_s: int = 86400) -> DataFrame:
    return RP.share_by_bucket(_docs(spark, tables_dir), width_s)


def approx_distinct_posts_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_share(_docs(spark, tables_dir))


def approx_top_tokens(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return RP.top_tokens(_docs(spark, tables_dir), k)


def opinion_shift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule tag, the days on which the share of negative posts changed for good."""
    return opinion_shifts(table(spark, tables_dir, "tagged_docs"))


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the words that posts use more than they usually do."""
    docs = RP.flatten(table(spark, tables_dir, "tagged_docs"))
    checkpoint_dir(spark)
    return trends.trending_words(docs)


def repost_groups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which posts repeat one text with a few words changed?

    ``share/`` gets the share of each class with every group counted once, by its first post. Returns
    ``id, group_id, n_posts``.
    """
    out = output_dir(spark, out_dir, "repost_groups")
    docs = RP.flatten(table(spark, tables_dir, "tagged_docs"))
    groups = materialize(reposts.repost_groups(docs, materialized_in(new_version(join_path(out, "work")))), new_version(join_path(out, "groups")))
    first = docs.join(groups.where("id = group_id").select("id"), "id")
    RP.share(first).write.parquet(new_version(join_path(out, "share")))
    return groups


def sentiment_driver_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Which words set the negative posts of a day apart from its positive ones?"""
    return RP.driver_terms(_docs(spark, tables_dir), k)


def vocabulary_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each day's wording has the classifier never seen in training?"""
    return RP.vocabulary_drift(_docs(spark, tables_dir), corpus_tokens(table(spark, tables_dir, "corpus_files")))


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize(_docs(spark, tables_dir), "tweet").select("id", "tokens")


def hashed_features_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _docs(spark, tables_dir).where(F.col("tweet").isNotNull())
    feats = M.features(docs, ["id"], "tweet")
    return feats.where(F.col("bucket").isNotNull()).select(
        "id", F.col("bucket").cast("int").alias("bucket"), "n")


def weights_score_posts(spark: SparkSession, tables_dir: str, weights: DataFrame | None = None) -> DataFrame:
    """Margin and class of every stored post from a weight table.

    Defaults to the fixed stand-in weights, whose margins are whole numbers.
    """
    w = weights if weights is not None else M.rule_weights(spark)
    scored = M.weights_margin(_docs(spark, tables_dir), ["id"], "tweet", w)
    margin = F.col("margin").cast("long") if weights is None else F.col("margin")
    return scored.select("id", margin.alias("margin"), "prediction")


SEARCH_DOCUMENTS = T.StructType([T.StructField("id", T.StringType()), T.StructField("body", T.StringType())])


def scored_doc_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the store as search documents ``id, body`` into an index.

    Documents are written in bulk into ``documents/``, an insert-if-absent
    table keyed by id: an id already indexed keeps its document. Returns
    the index after the export.
    """
    docs = RP.export_documents(table(spark, tables_dir, "scored_docs"))
    out = output_dir(spark, out_dir, "scored_doc_export")
    index = UniqueTable(spark, join_path(out, "documents"), SEARCH_DOCUMENTS, "id")
    index.insert_if_absent(docs, index.new_run())
    return index.read()


# Reference SQL (DuckDB, tables as views) for the store reports. Post time:
# the zone-less string when it has the shape yyyy-MM-dd[T ]HH:mm[:ss[.f]].
_DOCS_SQL = """
docs AS (
  SELECT id, doc.tweet AS tweet, doc.prediction AS prediction,
         CASE WHEN regexp_full_match(doc.timestamp, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?')
              THEN try_cast(replace(doc.timestamp, 'T', ' ') AS TIMESTAMP) END AS post_time
  FROM scored_docs
)"""

SENTIMENT_SHARE_REPORT_SQL = """
WITH """ + _DOCS_SQL + """
SELECT prediction, count(DISTINCT id) AS n_posts,
       100.0 * count(DISTINCT id) / sum(count(DISTINCT id)) OVER () AS pct
FROM docs GROUP BY prediction
"""

SENTIMENT_TIMELINE_REPORT_SQL = """
WITH """ + _DOCS_SQL + """
SELECT make_timestamp(CAST(floor(epoch_us(post_time) / 3600000000) AS BIGINT) * 3600000000) AS bucket_start,
       prediction, count(*) AS n
FROM docs WHERE post_time IS NOT NULL GROUP BY ALL
"""

PREDICTION_HISTOGRAM_SQL = """
SELECT CAST(floor(doc.prediction / 1.0) * 1.0 AS DOUBLE) AS bucket, count(*) AS n
FROM scored_docs GROUP BY ALL
"""

SENTIMENT_SHARE_BY_BUCKET_SQL = """
WITH """ + _DOCS_SQL + """,
counts AS (
  SELECT make_timestamp(CAST(floor(epoch_us(post_time) / 86400000000) AS BIGINT) * 86400000000) AS bucket_start,
         prediction, count(*) AS n
  FROM docs WHERE post_time IS NOT NULL GROUP BY ALL
)
SELECT bucket_start, prediction, n, 100.0 * n / sum(n) OVER (PARTITION BY bucket_start) AS pct FROM counts
"""

AUTO_INTERVAL_TIMELINE_SQL = """
WITH """ + _DOCS_SQL + """,
timed AS (SELECT * FROM docs WHERE post_time IS NOT NULL),
span AS (SELECT (epoch_us(max(post_time)) - epoch_us(min(post_time))) / 1e6 AS s FROM timed),
width AS (
  SELECT CAST(coalesce(min(w) FILTER (WHERE (SELECT s FROM span) / w <= 100), 31536000) AS BIGINT) AS w
  FROM unnest([1, 5, 10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800, 2592000,
               31536000]) AS t(w)
)
SELECT CAST((SELECT w FROM width) AS BIGINT) AS width_s,
       make_timestamp(CAST(floor(epoch_us(post_time) / ((SELECT w FROM width) * 1000000)) AS BIGINT)
                      * (SELECT w FROM width) * 1000000) AS bucket_start,
       prediction, count(*) AS n
FROM timed GROUP BY ALL
"""

TOKENIZE_POSTS_SQL = """
SELECT id,
       CASE WHEN doc.tweet IS NULL THEN NULL
            WHEN rtrim(lower(doc.tweet), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = ''
                 AND doc.tweet <> '' THEN []
            ELSE string_split_regex(rtrim(lower(doc.tweet), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                    '[ \\t\\n\\x0B\\f\\r]') END AS tokens
FROM scored_docs
"""

HASHED_FEATURES_EXPORT_SQL = """
WITH docs AS (SELECT id, doc.tweet AS tweet FROM scored_docs WHERE doc.tweet IS NOT NULL),
flat AS (SELECT id, unnest(""" + tokens_sql("tweet") + """) AS token FROM docs),
""" + token_buckets_ctes("flat") + """
SELECT f.id, tb.bucket, count(*) AS n FROM flat f JOIN token_bucket tb USING (token) GROUP BY f.id, tb.bucket
"""

WEIGHTS_SCORE_POSTS_SQL = """
WITH docs AS (SELECT id, doc.tweet AS tweet FROM scored_docs),
""" + stand_in_margins_ctes("docs", "id", "tweet") + """
SELECT id, margin, prediction FROM scored
"""

APPROX_TOP_TOKENS_SQL = """
WITH docs AS (SELECT doc.tweet AS tweet FROM scored_docs WHERE doc.tweet IS NOT NULL),
flat AS (SELECT unnest(""" + tokens_sql("tweet") + """) AS token FROM docs),
counts AS (SELECT token, count(*) AS n_est FROM flat WHERE token <> '' GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n_est DESC, token ASC) AS INTEGER) AS rank, token, n_est
FROM counts ORDER BY n_est DESC, token ASC LIMIT 100
"""

SENTIMENT_DRIVER_TERMS_SQL = """
WITH """ + _DOCS_SQL + """,
posts AS (
  SELECT CAST(post_time AS DATE) AS day, prediction = 0 AS negative,
         list_distinct(list_transform(regexp_extract_all(tweet, '[\\pL\\pN]+'), lambda x: lower(x))) AS words
  FROM docs WHERE prediction IN (0, 1) AND tweet IS NOT NULL AND post_time IS NOT NULL
),
days AS (
  SELECT day, count(*) FILTER (WHERE negative) AS n, count(*) FILTER (WHERE NOT negative) AS p
  FROM posts GROUP BY day HAVING bool_or(negative) AND NOT bool_and(negative)
),
terms AS (
  SELECT day, word, count(*) FILTER (WHERE negative) AS n_negative, count(*) FILTER (WHERE NOT negative) AS n_positive
  FROM posts, unnest(words) AS u(word) GROUP BY day, word
),
sided AS (
  SELECT *, n_negative * p - n_positive * n AS apart, CASE WHEN apart > 0 THEN 'negative' ELSE 'positive' END AS direction
  FROM terms JOIN days USING (day) WHERE n_negative * p <> n_positive * n
)
SELECT day, direction, row_number() OVER (PARTITION BY day, direction ORDER BY abs(apart) DESC, word) AS rank, word,
       n_negative, n_positive, 100.0 * (n_negative / n - n_positive / p) AS diff
FROM sided QUALIFY rank <= 10
"""

VOCABULARY_DRIFT_REPORT_SQL = """
WITH """ + _DOCS_SQL + """,
""" + _CORPUS_ROWS_SQL + """,
known AS (
  SELECT DISTINCT unnest(string_split_regex(lower(text), '[ \\t\\n\\x0B\\f\\r]')) AS token
  FROM corpus WHERE text IS NOT NULL AND positive IS NOT NULL
),
tokens AS (
  SELECT CAST(post_time AS DATE) AS day, unnest(string_split_regex(lower(tweet), '[ \\t\\n\\x0B\\f\\r]')) AS token
  FROM docs WHERE tweet IS NOT NULL AND post_time IS NOT NULL
)
SELECT day, count(*) AS n_tokens, count(*) FILTER (WHERE k.token IS NULL) AS n_unseen,
       count(DISTINCT t.token) FILTER (WHERE k.token IS NULL) AS n_unseen_terms,
       100.0 * count(*) FILTER (WHERE k.token IS NULL) / count(*) AS pct_unseen
FROM tokens t LEFT JOIN known k USING (token) WHERE t.token <> '' GROUP BY day
"""
