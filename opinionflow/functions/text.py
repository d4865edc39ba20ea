"""Text columns: review cleaning, rule words and classifier tokens."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters the corpus builder deletes from review text, with nothing put in
# their place: double quote, line feed, carriage return, tab and backslash.
REVIEW_DELETED_CHARS = "\"\n\r\t\\"

# A word of a keyword rule or a post: a maximal run of Unicode letters and
# digits; everything else separates words.
WORD_PATTERN = r"[\p{L}\p{N}]+"

# Width of the classifier's hashed feature space (2^18 buckets).
NUM_BUCKETS = 262144


def clean_review_text(text: Column) -> Column:
    """Delete quotes, line breaks, tabs and backslashes from review text."""
    return F.translate(text, REVIEW_DELETED_CHARS, "")


def vote_label(voted_up: Column) -> Column:
    """1 for a positive vote, else 0 (an unknown vote counts as 0)."""
    return F.when(voted_up, F.lit(1)).otherwise(F.lit(0)).cast("int")


def words(text: Column) -> Column:
    """Lower-cased letter-and-digit runs of ``text`` (no accent folding)."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))


def distinct_words(text: Column) -> Column:
    """Sorted distinct words of ``text``."""
    return F.array_sort(F.array_distinct(words(text)))


def tokenize(df: DataFrame, text_col: str, out_col: str = "tokens") -> DataFrame:
    """The classifier's tokens: lower-case, split at each whitespace character.

    Trailing empty tokens vanish, leading and inner ones stay, punctuation
    stays and a no-break space does not split (the MLlib ``Tokenizer``).
    Null text gives null tokens.
    """
    tmp_in = f"__{out_col}_in"
    tmp_out = f"__{out_col}_out"
    guarded = df.withColumn(tmp_in, F.coalesce(F.col(text_col), F.lit("")))
    out = Tokenizer(inputCol=tmp_in, outputCol=tmp_out).transform(guarded)
    return (out.withColumn(out_col, F.when(F.col(text_col).isNotNull(), F.col(tmp_out)))
            .drop(tmp_in, tmp_out))


def term_counts(df: DataFrame, tokens_col: str, out_col: str = "features") -> DataFrame:
    """Hashed term counts of a token array as a sparse vector (no IDF)."""
    return HashingTF(inputCol=tokens_col, outputCol=out_col, numFeatures=NUM_BUCKETS).transform(df)


def sparse_entries(vector: Column) -> Column:
    """``array<struct<bucket int, n double>>`` of a sparse vector's entries."""
    u = F.unwrap_udt(vector)
    return F.arrays_zip(u["indices"].alias("bucket"), u["values"].alias("n"))


def token_buckets(df: DataFrame, token_col: str, out_col: str = "bucket") -> DataFrame:
    """The hash bucket of each single token (MurmurHash3 x86-32, seed 42)."""
    one = f"__{out_col}_one"
    vec = f"__{out_col}_vec"
    out = term_counts(df.withColumn(one, F.array(F.col(token_col))), one, vec)
    return out.withColumn(out_col, F.unwrap_udt(F.col(vec))["indices"][0]).drop(one, vec)
