"""Jobs over landed corpus files: loading, inspection and token statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.operators import corpus as C
from opinionflow.plans.common import materialize, output_dir, table
from opinionflow.session import join_path
from opinionflow.sources.corpus import corpus_elements, parse_bodies


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "corpus_files")


def corpus_json_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of every complete corpus array: ``path, id, text, positive``.

    Bodies that are not complete arrays are written to ``rejects/``.
    """
    out = output_dir(spark, out_dir, "corpus_json_load")
    parsed = materialize(parse_bodies(_files(spark, tables_dir)), join_path(out, "parsed"))
    (parsed.where(F.col("elements").isNull())
     .select("path", F.lit("not a complete JSON array").alias("reason"))
     .write.mode("errorifexists").parquet(join_path(out, "rejects")))
    return parsed.where(F.col("elements").isNotNull()).select("path", F.inline("elements"))


def corpus_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.label_balance(_files(spark, tables_dir))


def corpus_preview(spark: SparkSession, tables_dir: str, n: int = C.PREVIEW_ROWS) -> DataFrame:
    return C.preview(corpus_elements(_files(spark, tables_dir)), n)


def token_frequency_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.token_frequency_by_class(_files(spark, tables_dir))


def hash_bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.hash_bucket_collisions(_files(spark, tables_dir))


# Reference SQL (DuckDB, tables as views) for the corpus jobs. DuckDB's JSON
# reader refuses raw control characters inside strings, so every control
# character other than tab, line feed and carriage return is first turned
# into its JSON escape; the bodies hold no tab or line break inside strings.
def _escape_controls(expr: str) -> str:
    for code in range(32):
        if code not in (9, 10, 13):
            expr = f"replace({expr}, chr({code}), '\\u{code:04x}')"
    return expr


_CORPUS_ROWS_SQL = """
bodies AS (
  SELECT path, """ + _escape_controls("body") + """ AS b FROM corpus_files
),
parsed AS (
  SELECT path, CASE WHEN json_valid(b) AND json_type(b) = 'ARRAY' THEN b END AS arr FROM bodies
),
elements AS (
  SELECT path, unnest(json_extract(arr, '$[*]')) AS e FROM parsed WHERE arr IS NOT NULL
),
corpus AS (
  SELECT path, json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.text') AS text,
         TRY_CAST(json_extract_string(e, '$.positive') AS INTEGER) AS positive
  FROM elements
)"""

CORPUS_JSON_LOAD_SQL = """
WITH """ + _CORPUS_ROWS_SQL + """
SELECT path, id, text, positive FROM corpus
"""

CORPUS_LABEL_BALANCE_SQL = """
WITH """ + _CORPUS_ROWS_SQL + """
SELECT p.path, p.arr IS NOT NULL AS readable,
       count(c.path) AS n_rows,
       count(c.path) FILTER (WHERE c.positive = 1) AS n_positive,
       count(c.path) FILTER (WHERE c.positive = 0) AS n_negative,
       count(c.path) FILTER (WHERE c.text IS NULL) AS n_null_text
FROM parsed p LEFT JOIN corpus c ON c.path = p.path
GROUP BY p.path, p.arr IS NOT NULL
"""

CORPUS_PREVIEW_SQL = """
WITH """ + _CORPUS_ROWS_SQL + """
SELECT path, id, positive,
       CASE WHEN length(text) <= 20 THEN text ELSE substr(text, 1, 17) || '...' END AS text_preview
FROM corpus
ORDER BY TRY_CAST(id AS DECIMAL(38, 0)) NULLS LAST, path NULLS LAST, text NULLS LAST, positive NULLS LAST
LIMIT 20
"""

TOKEN_FREQUENCY_BY_CLASS_SQL = """
WITH """ + _CORPUS_ROWS_SQL + """,
tokens AS (
  SELECT positive,
         CASE WHEN rtrim(lower(text), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = ''
                   AND text <> '' THEN []
              ELSE string_split_regex(rtrim(lower(text), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                      '[ \\t\\n\\x0B\\f\\r]') END AS toks
  FROM corpus WHERE text IS NOT NULL AND positive IS NOT NULL
)
SELECT token, count(*) FILTER (WHERE positive = 1) AS n_pos, count(*) FILTER (WHERE positive = 0) AS n_neg
FROM tokens, unnest(toks) AS u(token) GROUP BY token
"""
