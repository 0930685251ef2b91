"""Column expressions for raw JSON post lines.

A line is parsed once with ``from_json`` into VARIANT-typed top-level fields.
That keeps three distinctions that a typed schema or ``get_json_object``
loses:

* a key holding JSON ``null`` (a VARIANT null) versus an absent key (SQL
  NULL), which decides whether a post is a repost;
* a value of the wrong JSON type (an id written as text) versus a syntax
  error: only the latter marks the line malformed;
* exact types: an id is taken only when it is a JSON integer that fits 64
  bits, text only when it is a JSON string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordgap.functions.text import is_blank, strip_whitespace, unicode_tokens

# Seven Swedish pronouns counted in posts.
KEYWORDS = ("den", "denna", "denne", "det", "han", "hen", "hon")
TOTAL_LABEL = "TotalCount"

_FIELDS = ("id", "created_at", "text", "lang", "user", "retweeted_status", "delete")
# The top-level JSON field each post column is read from.
_SOURCE_FIELD = {"post_id": "id", "created_at": "created_at", "user_id": "user",
                 "screen_name": "user", "lang": "lang", "text": "text",
                 "is_repost": "retweeted_status", "repost_of": "retweeted_status"}


_MARK = "hash of the line"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Timestamps such as 'Sun May 01 00:23:43 +0000 2016'; the weekday is skipped.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _typed(v: Column, path: str, kind: str, sql_type: str) -> Column:
    """``v`` at ``path`` when its JSON type is ``kind``, else null."""
    node = F.variant_get(v, path, "variant") if path != "$" else v
    return F.when(F.schema_of_variant(node) == kind, F.try_variant_get(v, path, sql_type))


def parse_object(text: Column, fields=_FIELDS) -> Column:
    """The VARIANT ``fields`` of a text that is exactly one JSON object, else null.

    The text is read as the first of two elements of an array.  Whatever
    follows the object, another object or a stray bracket, then breaks the
    array or changes its length, which a parse of the text alone overlooks.  The
    second element is the text's hash: a text that closes the array itself can't
    hold its own hash before that.
    """
    schema = ", ".join(f"`{f}`: variant" for f in fields)
    mark = F.xxhash64(text).cast("string")
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_MARK}":'), mark, F.lit("}]")),
                       f"array<struct<{schema}, `{_MARK}`: string>>", _JSON_OPTIONS)
    return F.when((F.size(pair) == 2) & F.equal_null(F.get(pair, F.lit(1))[_MARK], mark),
                  F.get(pair, F.lit(0)))


def parse_raw(raw: Column | str, wanted=None) -> Column:
    """A struct ``(kind, j)`` for a raw line.

    ``kind`` is ``blank`` (empty or whitespace only), ``malformed`` (not valid
    JSON, or not an object), ``notice`` (an object with a top-level
    ``delete`` key) or ``post``.  ``j`` holds the parsed fields; with
    ``wanted`` (post column names) only the fields those columns need are
    built, since making VARIANT values costs more than skipping text.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    stripped = strip_whitespace(raw)
    fields = _FIELDS if wanted is None else tuple(
        dict.fromkeys([*(_SOURCE_FIELD[w] for w in wanted), "delete"]))
    j = parse_object(stripped, fields)
    kind = (F.when(is_blank(raw), "blank")
            .when(j.isNull(), "malformed")
            .when(j["delete"].isNotNull(), "notice")
            .otherwise("post"))
    return F.struct(kind.alias("kind"), j.alias("j"))


POST_FIELDS = ("post_id", "created_at", "user_id", "screen_name", "lang", "text", "is_repost",
               "repost_of")


def post_columns(parsed: Column, wanted=POST_FIELDS) -> list[Column]:
    """Typed post columns, in ``wanted`` order, from the struct of :func:`parse_raw`."""
    j = parsed["j"]

    def created_at() -> Column:
        text = _typed(j["created_at"], "$", "STRING", "string")
        return F.try_to_timestamp(F.substring(text, 5, 1 << 20), F.lit(CREATED_AT_FORMAT))

    make = {
        "post_id": lambda: _typed(j["id"], "$", "BIGINT", "bigint"),
        "created_at": created_at,
        "user_id": lambda: _typed(j["user"], "$.id", "BIGINT", "bigint"),
        "screen_name": lambda: _typed(j["user"], "$.screen_name", "STRING", "string"),
        "lang": lambda: _typed(j["lang"], "$", "STRING", "string"),
        "text": lambda: _typed(j["text"], "$", "STRING", "string"),
        "is_repost": lambda: j["retweeted_status"].isNotNull(),
        "repost_of": lambda: _typed(j["retweeted_status"], "$.id", "BIGINT", "bigint"),
    }
    return [make[name]().alias(name) for name in wanted]


def post_tokens(text: Column | str) -> Column:
    """Lower-cased tokens split at runs of Unicode whitespace, punctuation kept."""
    text = F.col(text) if isinstance(text, str) else text
    return unicode_tokens(F.lower(text))


def keyword_tokens(tokens: Column | str, keywords=KEYWORDS) -> Column:
    """The tokens that are exactly one of the keywords, repeats kept."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    kw = F.array(*[F.lit(k) for k in keywords])
    return F.filter(tokens, lambda t: F.array_contains(kw, t))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)
