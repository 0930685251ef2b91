"""DuckDB SQL stating what the post and partial-count queries return.

Views: ``tweet_lines``, ``pronoun_list`` and ``map_output``.  DuckDB's own
JSON reader decides validity and value types here, independently of the
Spark parser; each constant is checked against the Spark job of the same
name by the tests.
"""

from __future__ import annotations

from wordgap.functions.posts import KEYWORDS
from wordgap.plans.duckdb_text import NON_WS, WS_LITERAL, literal, tokens

_KW = ", ".join(f"'{k}'" for k in KEYWORDS)
_INT_TYPES = "('BIGINT', 'UBIGINT')"


def _typed(path: str, kind: str) -> str:
    if kind == "int":
        return (f"CASE WHEN json_type(j, '{path}') IN {_INT_TYPES} "
                f"THEN TRY_CAST(json_extract_string(j, '{path}') AS BIGINT) END")
    return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN json_extract_string(j, '{path}') END"


_CLASSIFIED = f"""
stripped AS (
  SELECT source_file, line_no, received_at, raw, trim(raw, {WS_LITERAL}) AS s FROM lines),
parsed AS (
  SELECT *, CASE WHEN json_valid(s) THEN s END AS j FROM stripped),
classified AS (
  SELECT *,
    CASE WHEN NOT regexp_matches(raw, {literal(NON_WS)}) THEN 'blank'
         WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
         WHEN json_exists(j, '$.delete') THEN 'notice'
         ELSE 'post' END AS kind
  FROM parsed),
objects AS (
  SELECT source_file, line_no, received_at, kind,
    {_typed('$.id', 'int')} AS post_id,
    try_strptime({_typed('$.created_at', 'str')}, '%a %b %d %H:%M:%S %z %Y') AS created_at,
    {_typed('$.user.id', 'int')} AS user_id,
    {_typed('$.user.screen_name', 'str')} AS screen_name,
    {_typed('$.lang', 'str')} AS lang,
    {_typed('$.text', 'str')} AS text,
    json_exists(j, '$.retweeted_status') AS is_repost,
    {_typed('$.retweeted_status.id', 'int')} AS repost_of
  FROM classified WHERE kind IN ('post', 'notice')),
posts AS (SELECT * EXCLUDE (kind) FROM objects WHERE kind = 'post'),
originals AS (
  SELECT *, {tokens('lower(text)')} AS tokens FROM objects WHERE NOT is_repost AND text IS NOT NULL)
"""
CLASSIFIED = f"lines AS (SELECT * FROM tweet_lines), {_CLASSIFIED}"
ARCHIVED = f"lines AS (SELECT *, NULL::TIMESTAMP AS received_at FROM tweet_archive), {_CLASSIFIED}"

PARSE_TWEETS_SQL = f"WITH {CLASSIFIED} SELECT * FROM posts"

BAD_TWEET_LINES_SQL = f"""
WITH {CLASSIFIED}
SELECT source_file, line_no, kind AS reason, raw FROM classified WHERE kind <> 'post'
"""

RAW_LINE_COUNTS_PER_FILE_SQL = f"""
SELECT source_file, min(received_at) AS received_at, count(*)::BIGINT AS n_lines,
       count_if(NOT regexp_matches(raw, {literal(NON_WS)}))::BIGINT AS n_blank
FROM tweet_lines GROUP BY 1
"""


def _keyword_counts(originals: str, by: str = "") -> str:
    sel = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    having = "" if by else "HAVING count(*) > 0"
    return f"""
SELECT {sel}word, count(*)::BIGINT AS n
FROM (SELECT {sel}unnest(tokens) AS word FROM {originals})
WHERE word IN ({_KW}) GROUP BY {sel}word
UNION ALL
SELECT {sel}'TotalCount' AS word, count(*)::BIGINT AS n FROM {originals} {grp} {having}
"""


#: Right where every line is readable; the job fails where one isn't.
TWEET_KEYWORD_COUNTS_SQL = f"WITH {ARCHIVED} {_keyword_counts('originals')}"

TWEET_KEYWORD_COUNTS_LENIENT_SQL = f"WITH {CLASSIFIED} {_keyword_counts('originals')}"

UNIQUE_TWEET_KEYWORD_COUNTS_SQL = f"""
WITH {CLASSIFIED},
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id
                                 ORDER BY received_at, source_file, line_no) AS r
    FROM objects WHERE post_id IS NOT NULL) WHERE r = 1),
unique_posts AS (
  SELECT source_file, line_no, text, is_repost FROM firsts
  UNION ALL SELECT source_file, line_no, text, is_repost FROM objects WHERE post_id IS NULL),
unique_originals AS (
  SELECT *, {tokens('lower(text)')} AS tokens FROM unique_posts
  WHERE NOT is_repost AND text IS NOT NULL)
{_keyword_counts('unique_originals')}
"""

DEDUPE_TWEETS_SQL = f"""
WITH {CLASSIFIED}
SELECT source_file, line_no, received_at, post_id, created_at, user_id, screen_name, lang, text,
       is_repost, repost_of
FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at, source_file, line_no) AS r
      FROM posts)
WHERE post_id IS NULL OR r = 1
"""

KEYWORD_COUNTS_PER_DAY_SQL = f"""
WITH {CLASSIFIED},
dated AS (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, tokens FROM originals
          WHERE created_at IS NOT NULL)
{_keyword_counts('dated', 'day')}
"""

KEYWORD_USERS_SQL = f"""
WITH {CLASSIFIED},
occ AS (SELECT user_id, line_no, source_file, unnest(tokens) AS word FROM originals
        WHERE user_id IS NOT NULL)
SELECT o.user_id, o.n_posts, coalesce(k.n_keywords, 0)::BIGINT AS n_keywords
FROM (SELECT user_id, count(*)::BIGINT AS n_posts FROM originals WHERE user_id IS NOT NULL GROUP BY 1) o
LEFT JOIN (SELECT user_id, count(*) AS n_keywords FROM occ WHERE word IN ({_KW}) GROUP BY 1) k
  ON o.user_id = k.user_id
"""

KEYWORD_POST_COUNTS_SQL = f"""
WITH {CLASSIFIED},
occ AS (SELECT DISTINCT source_file, line_no, received_at, word FROM (
          SELECT source_file, line_no, received_at, unnest(tokens) AS word FROM originals))
SELECT word, count(*)::BIGINT AS n_posts FROM occ WHERE word IN ({_KW}) GROUP BY 1
"""

TWEET_TOP_WORDS_SQL = f"""
WITH {CLASSIFIED},
counts AS (SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(tokens) AS word FROM originals)
           GROUP BY 1)
SELECT rank::INTEGER AS rank, word, n FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, word) AS rank FROM counts) WHERE rank <= 10
"""

POST_VOLUME_HOURLY_SQL = f"""
WITH {CLASSIFIED}
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour,
       count_if(NOT is_repost)::BIGINT AS n_originals, count_if(is_repost)::BIGINT AS n_reposts
FROM posts WHERE created_at IS NOT NULL GROUP BY 1
"""

ARRIVAL_LAG_SUMMARY_SQL = f"""
WITH {CLASSIFIED},
lags AS (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day,
                (epoch(received_at)::BIGINT - epoch(created_at)::BIGINT) AS lag_s
         FROM posts WHERE created_at IS NOT NULL)
SELECT day, count(*)::BIGINT AS n, count_if(lag_s > 3600)::BIGINT AS n_late_1h,
       max(lag_s)::BIGINT AS max_lag_s
FROM lags GROUP BY 1
"""

TWEET_KEYWORD_COUNTS_SQL_SQL = """
WITH fields AS (
  SELECT CASE WHEN json_valid(raw) THEN raw END AS j FROM tweet_lines),
kept AS (
  SELECT json_extract_string(j, '$.text') AS text FROM fields
  WHERE json_extract_string(j, '$.id') IS NOT NULL AND json_extract_string(j, '$.text') IS NOT NULL
    AND json_extract_string(j, '$.retweeted_status') IS NULL),
pieces AS (SELECT unnest(string_split(lower(text), ' ')) AS word FROM kept)
SELECT word, count(*)::BIGINT AS count FROM pieces
WHERE word IN (SELECT word FROM pronoun_list) GROUP BY 1
"""

_PARTS = f"""
stripped AS (SELECT trim(line, {WS_LITERAL}) AS s FROM map_output),
split AS (
  SELECT split_part(s, ',', 1) AS key,
         CASE WHEN strpos(s, ',') > 0 THEN trim(substr(s, strpos(s, ',') + 1), {WS_LITERAL}) END AS c
  FROM stripped),
parts AS (
  SELECT key, CASE WHEN regexp_matches(c, '^[+-]?[0-9]+$') THEN TRY_CAST(c AS BIGINT) END AS n
  FROM split),
keys AS (
  SELECT key, sum(n)::BIGINT AS n, count(*)::BIGINT AS n_lines, count_if(n IS NULL)::BIGINT AS n_bad
  FROM parts GROUP BY 1)
"""

MERGE_PARTIAL_COUNTS_SQL = f"WITH {_PARTS} SELECT key, n FROM keys WHERE n_bad = 0"

BAD_PARTIAL_COUNT_KEYS_SQL = f"WITH {_PARTS} SELECT key, n_lines, n_bad FROM keys WHERE n_bad > 0"

KEYWORD_COUNTS_HOURLY_SQL = f"""
WITH {CLASSIFIED},
hourly AS (SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS window_start, tokens
           FROM originals WHERE created_at IS NOT NULL)
{_keyword_counts('hourly', 'window_start')}
"""
