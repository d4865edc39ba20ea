"""JSON payloads of feed lines and topic records.

Payloads are parsed into Spark's ``VARIANT`` so that a check can tell a JSON
object from an array, a string from a number, and a missing key from a null
one, all inside the JVM. Values read "as strings" keep the text of a JSON
string and the digits of a JSON number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinionflow.schemas import RAW_TOPIC, WRAPPED_TOPIC


def payload_text(value: Column) -> Column:
    """Binary payload reinterpreted as text (bytes unchanged)."""
    return value.cast("string")


def is_utf8(value: Column) -> Column:
    """True when the binary payload is valid UTF-8 (null for a null payload)."""
    return F.is_valid_utf8(payload_text(value))


def decode_utf8(value: Column) -> Column:
    """Decode a binary payload as UTF-8; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(payload_text(value))


def parse_json(text: Column) -> Column:
    """Parse text as JSON into a VARIANT; null when it is not valid JSON."""
    return F.try_parse_json(text)


def kind(v: Column) -> Column:
    """Top-level kind of a parsed value: OBJECT, ARRAY, STRING, BIGINT, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)


#: Closes the array that a text is parsed in; anything after the text's first value displaces it.
END = "end of value"


def as_object(v: Column) -> Column:
    """The value when it is a JSON object, else null."""
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


# Text that can only parse as a JSON object: '{' after optional white space.
OBJECT_START = r"^\s*\{"


def with_object(df: DataFrame, out: str, text: Column) -> DataFrame:
    """``df`` with ``out``: what ``text`` holds if it is exactly one JSON object, else null.

    Spark's parser stops after the first value. So the text is parsed as the first element of an array, and
    the element after it must be the last, ``END``. The array is a column of its own, so that each text is
    parsed once, in compiled code. The object test looks at the first character.
    """
    parsed = F.when(F.regexp_like(text, F.lit(OBJECT_START)), parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]'))))
    alone = ((F.try_variant_get("_parsed", "$[1]", "string") == END)
             & F.try_variant_get("_parsed", "$[2]", "variant").isNull())
    return (df.withColumn("_parsed", parsed)
            .withColumn(out, F.when(alone, F.try_variant_get("_parsed", "$[0]", "variant"))).drop("_parsed"))


def member(v: Column, name: str) -> Column:
    """A member of an object as a VARIANT (null when missing)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def has_value(v: Column, name: str) -> Column:
    """True when the member exists and is not JSON null."""
    m = member(v, name)
    return m.isNotNull() & ~F.coalesce(F.is_variant_null(m), F.lit(False))


def string_member(v: Column, name: str) -> Column:
    """A member's value when it is a JSON string, else null."""
    m = member(v, name)
    return F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def text_member(v: Column, name: str) -> Column:
    """A member read as a string: strings as they are, numbers as digits."""
    return F.try_variant_get(v, f"$.{name}", "string")


def where_parsed(df: DataFrame, cond: Column) -> DataFrame:
    """Keep the rows where ``cond`` holds, after the parse that produced them.

    A plain filter on parsed columns is pushed below the parsing
    projections with the parse expressions substituted into the predicate,
    so each record would be parsed several times. Emitting each kept row
    through a generator (``inline`` of a one-row array, none when ``cond``
    fails) keeps the predicate above the parse: every record is parsed once.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    return df.select(F.inline(F.when(cond, F.array(row)))).select(*cols)


def with_record_post(df: DataFrame, topic: str = "topic", value: str = "value",
                     out: str = "post") -> DataFrame:
    """Add the post object of each record as column ``out`` (VARIANT or null).

    Each stage is its own column, so the payload and the message are parsed
    once per record and later expressions refer to the parsed values
    instead of repeating the parse.
    """
    text = payload_text(F.col(value))
    staged = with_object(df, "_env", F.when(F.is_valid_utf8(text), text))
    staged = staged.withColumn("_msg", F.when(F.col(topic) == F.lit(WRAPPED_TOPIC),
                                              string_member(F.col("_env"), "message")))
    staged = with_object(staged, "_inner", F.col("_msg"))
    post = (F.when(F.col(topic) == F.lit(RAW_TOPIC), F.col("_env"))
            .when(F.col(topic) == F.lit(WRAPPED_TOPIC), F.col("_inner")))
    return staged.withColumn(out, post).drop("_env", "_msg", "_inner")


def encode_post(id_: Column, text: Column, timestamp: Column) -> Column:
    """Serialise a post as UTF-8 JSON bytes, writing nulls explicitly."""
    body = F.to_json(F.struct(id_.alias("id"), text.alias("text"), timestamp.alias("timestamp")),
                     {"ignoreNullFields": "false"})
    return F.encode(body, "UTF-8")


def wrap_envelope(message: Column) -> Column:
    """Embed a payload text as the string member ``message`` of an envelope."""
    return F.to_json(F.struct(message.alias("message")), {"ignoreNullFields": "false"})
