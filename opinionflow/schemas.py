"""Declared schemas of every landed table and wire record."""

from pyspark.sql import types as T

REVIEW = T.StructType([
    T.StructField("recommendationid", T.StringType()),
    T.StructField("review", T.StringType()),
    T.StructField("voted_up", T.BooleanType()),
    T.StructField("language", T.StringType()),
    T.StructField("timestamp_created", T.LongType()),
])

REVIEW_PAGES = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("cursor", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reviews", T.ArrayType(REVIEW)),
])

CORPUS_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

# One element of a corpus file: {"id": <number>, "text": "...", "positive": 0|1}.
# The id is read as text so that a JSON number keeps its exact digits.
CORPUS_ELEMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("positive", T.IntegerType()),
])

MATCH_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("rule_set", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("set_at", T.TimestampType()),
])

FEED_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Records of a message topic, with the column names a Kafka source uses.
TOPIC_LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

SCORED_DOC = T.StructType([
    T.StructField("tweet", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

SCORED_DOCS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("doc", SCORED_DOC),
])

# One finished write of a scoring stream and the documents that it stored.
STORE_WRITES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("docs", T.ArrayType(T.StructType([T.StructField("id", T.StringType()), *SCORED_DOC.fields]))),
])

# A post as published on the raw topic: all fields are strings on the wire.
POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# A scored post with the tags of the rules that it matched.
TAGGED_DOCS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("doc", SCORED_DOC),
])

# From when on a consumer group reads a topic's partition at an offset.
CONSUMER_COMMITS = T.StructType([
    T.StructField("consumer_group", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.LongType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "review_pages": REVIEW_PAGES,
    "corpus_files": CORPUS_FILES,
    "match_rules": MATCH_RULES,
    "feed_lines": FEED_LINES,
    "topic_log": TOPIC_LOG,
    "scored_docs": SCORED_DOCS,
    "store_writes": STORE_WRITES,
    "tagged_docs": TAGGED_DOCS,
    "consumer_commits": CONSUMER_COMMITS,
}

RAW_TOPIC = "posts.raw"
WRAPPED_TOPIC = "posts.wrapped"
