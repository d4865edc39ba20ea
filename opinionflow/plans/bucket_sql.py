"""SQL (DuckDB) for the classifier's tokens and hash buckets.

Used by the reference SQL of the jobs that hash tokens. Tokens: the text
lower-cased, trailing white space removed, split at each space, tab, line
feed, vertical tab, form feed and carriage return. Bucket: MurmurHash3
x86 32-bit with seed 42 over the token's UTF-8 bytes, read as a signed
32-bit integer and taken non-negative modulo 2^18.
"""

from __future__ import annotations

_M32 = "4294967295"
_WHITE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def tokens_sql(text: str) -> str:
    """SQL expression: the token list of ``text`` (null stays null)."""
    trimmed = f"rtrim(lower({text}), {_WHITE})"
    return (f"CASE WHEN {text} IS NULL THEN NULL "
            f"WHEN {trimmed} = '' AND {text} <> '' THEN [] "
            f"ELSE string_split_regex({trimmed}, '[ \\t\\n\\x0B\\f\\r]') END")


def _mul(a: str, c: str) -> str:
    return f"(({a}) * {c}::UBIGINT) & {_M32}"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & {_M32})"


def _mix_k(k: str) -> str:
    return _mul(_rotl(_mul(k, "3432918353"), 15), "461845907")


def _mix_h(h: str, k: str) -> str:
    return f"(({_rotl(f'xor({h}, {_mix_k(k)})', 13)}) * 5 + 3864292196) & {_M32}"


def _fmix(h: str) -> str:
    h = f"xor({h}, ({h}) >> 16)"
    h = _mul(h, "2246822507")
    h = f"xor({h}, ({h}) >> 13)"
    h = _mul(h, "3266489909")
    return f"xor({h}, ({h}) >> 16)"


def token_buckets_ctes(source: str, name: str = "token_bucket") -> str:
    """CTEs ending in ``name(token, bucket)`` for the distinct tokens of the
    relation ``source`` (one column ``token``)."""
    return f"""
_tb_b AS (SELECT DISTINCT token, octet_length(encode(token)) AS n, hex(encode(token)) AS hx FROM {source}),
_tb_bytes AS (
  SELECT token, n, list_transform(range(n), lambda i: ('0x' || substr(hx, 2 * i + 1, 2))::UBIGINT) AS bs
  FROM _tb_b),
_tb_k AS (
  SELECT token, n, bs,
         list_transform(range(n // 4), lambda j: bs[4 * j + 1] | (bs[4 * j + 2] << 8)
                                                 | (bs[4 * j + 3] << 16) | (bs[4 * j + 4] << 24)) AS ks
  FROM _tb_bytes),
_tb_h AS (
  SELECT token, n,
         list_reduce(list_prepend(42::UBIGINT, ks), lambda h, k: {_mix_h('h', 'k')}) AS h1,
         coalesce(list_sum(list_transform(range(n % 4), lambda i: bs[n - n % 4 + i + 1] << (8 * i))), 0)::UBIGINT
           AS k1
  FROM _tb_k),
_tb_t AS (SELECT token, n, CASE WHEN n % 4 > 0 THEN xor(h1, {_mix_k('k1')}) ELSE h1 END AS h2 FROM _tb_h),
_tb_f AS (SELECT token, {_fmix('xor(h2, n::UBIGINT)')} AS hu FROM _tb_t),
{name} AS (
  SELECT token, CAST(((CASE WHEN hu >= 2147483648 THEN hu::BIGINT - 4294967296 ELSE hu::BIGINT END)
                      % 262144 + 262144) % 262144 AS INTEGER) AS bucket
  FROM _tb_f)"""


def stand_in_margins_ctes(source: str, key: str, text: str, name: str = "scored") -> str:
    """CTEs ending in ``name(key, margin, prediction)`` under the stand-in
    weights (bucket mod 7) - 3 with intercept 0, for ``source`` rows."""
    return f"""
_sm_tok AS (SELECT {key} AS k, unnest({tokens_sql(text)}) AS token FROM {source} WHERE {text} IS NOT NULL),
_sm_keys AS (SELECT DISTINCT {key} AS k FROM {source} WHERE {text} IS NOT NULL),
{token_buckets_ctes('_sm_tok', '_sm_tb')},
_sm_sum AS (
  SELECT t.k, sum(tb.bucket % 7 - 3) AS margin FROM _sm_tok t JOIN _sm_tb tb USING (token) GROUP BY t.k),
{name} AS (
  SELECT k.k AS {key}, CAST(coalesce(s.margin, 0) AS BIGINT) AS margin,
         CASE WHEN coalesce(s.margin, 0) > 0 THEN 1.0 ELSE 0.0 END AS prediction
  FROM _sm_keys k LEFT JOIN _sm_sum s USING (k))"""
