"""DuckDB SQL stating what the corpus and bitext queries return.

Each constant is a single query over the input tables as views
(``bitext_lines``) and is used by the tests to check the Spark job of the
same name on small tables.
"""

from __future__ import annotations

from wordgap.plans.duckdb_text import ASCII_TOKEN, clean, clean_wide, file_name, literal

_ASCII = literal(ASCII_TOKEN)

FIRST_LETTER_COUNTS_SQL = f"""
SELECT lower(substr(tok, 1, 1)) AS letter, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, {_ASCII})) AS tok FROM bitext_lines)
GROUP BY 1
"""

FIRST_LETTER_COUNTS_BY_LANGUAGE_SQL = f"""
SELECT lang, lower(substr(tok, 1, 1)) AS letter, count(*)::BIGINT AS n
FROM (SELECT lang, unnest(regexp_extract_all(line, {_ASCII})) AS tok FROM bitext_lines)
GROUP BY 1, 2
"""

CORPUS_LINE_COUNTS_SQL = """
SELECT l.lang, count(b.lang)::BIGINT AS n_lines
FROM (VALUES ('en'), ('sv')) AS l(lang) LEFT JOIN bitext_lines b ON b.lang = l.lang
GROUP BY 1
"""

CLEAN_CORPUS_SQL = f"""
SELECT path, lang, pos, {clean_wide('line')} AS tokens FROM bitext_lines
"""

_WORDS = f"(SELECT lang, unnest({clean('line')}) AS word FROM bitext_lines)"

WORD_COUNTS_SQL = f"""
SELECT lang, word, count(*)::BIGINT AS n FROM {_WORDS} GROUP BY 1, 2
"""

TOP_WORDS_SQL = f"""
SELECT lang, rank::INTEGER AS rank, word, n FROM (
  SELECT lang, word, n, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS rank
  FROM (SELECT lang, word, count(*)::BIGINT AS n FROM {_WORDS} GROUP BY 1, 2))
WHERE rank <= 10
"""

SENTENCE_LENGTH_HISTOGRAM_SQL = f"""
SELECT lang, len({clean('line')})::INTEGER AS n_tokens, count(*)::BIGINT AS n_lines
FROM bitext_lines GROUP BY 1, 2
"""

NUMBER_LINES_SQL = """
SELECT lang, path, pos,
       (row_number() OVER (PARTITION BY lang ORDER BY path, pos) - 1)::BIGINT AS line_no
FROM bitext_lines
"""

APPROX_DISTINCT_WORDS_EXACT_SQL = f"""
SELECT l.lang, count(DISTINCT w.word)::BIGINT AS approx_words
FROM (SELECT DISTINCT lang FROM bitext_lines) l LEFT JOIN {_WORDS} w ON w.lang = l.lang
GROUP BY 1
"""

_SIDES = f"""
en AS (SELECT {file_name('path')} AS file, pos, line AS en_line FROM bitext_lines WHERE lang = 'en'),
sv AS (SELECT {file_name('path')} AS file, pos, line AS sv_line FROM bitext_lines WHERE lang = 'sv')
"""

ALIGN_LINES_SQL = f"""
WITH {_SIDES}
SELECT en.file, en.pos, en_line, sv_line FROM en JOIN sv ON en.file = sv.file AND en.pos = sv.pos
"""

ALIGN_BY_LINE_NUMBER_SQL = """
WITH numbered AS (
  SELECT lang, line, row_number() OVER (PARTITION BY lang ORDER BY path, pos) - 1 AS line_no
  FROM bitext_lines)
SELECT e.line_no::BIGINT AS line_no, e.line AS en_line, s.line AS sv_line
FROM numbered e JOIN numbered s ON e.line_no = s.line_no AND e.lang = 'en' AND s.lang = 'sv'
"""

BITEXT_ALIGNMENT_CHECK_SQL = f"""
SELECT file, count_if(lang = 'en')::BIGINT AS en_lines, count_if(lang = 'sv')::BIGINT AS sv_lines,
       CASE WHEN count_if(lang = 'en') = count_if(lang = 'sv') THEN 'ok' ELSE 'mismatch' END AS status
FROM (SELECT {file_name('path')} AS file, lang FROM bitext_lines) GROUP BY 1
"""

_KEPT = f"""
WITH {_SIDES},
pairs AS (
  SELECT en.file, en.pos, {clean('en_line')} AS en_tokens, {clean('sv_line')} AS sv_tokens
  FROM en JOIN sv ON en.file = sv.file AND en.pos = sv.pos),
kept AS (
  SELECT * FROM pairs
  WHERE len(en_tokens) = len(sv_tokens) AND len(en_tokens) BETWEEN 1 AND 30)
"""

ALIGNABLE_LINE_PAIRS_SQL = f"""
{_KEPT}
SELECT file, pos, en_tokens, sv_tokens FROM kept
"""

ALIGNMENT_DROP_REASONS_SQL = f"""
WITH
en AS (SELECT {file_name('path')} AS file, pos, len({clean('line')}) AS n_en
       FROM bitext_lines WHERE lang = 'en'),
sv AS (SELECT {file_name('path')} AS file, pos, len({clean('line')}) AS n_sv
       FROM bitext_lines WHERE lang = 'sv')
SELECT reason, count(*)::BIGINT AS n FROM (
  SELECT CASE WHEN n_en IS NULL OR n_sv IS NULL THEN 'no_partner'
              WHEN n_en = 0 OR n_sv = 0 THEN 'empty'
              WHEN n_en <> n_sv THEN 'unequal'
              WHEN n_en > 30 THEN 'too_long'
              ELSE 'kept' END AS reason
  FROM en FULL OUTER JOIN sv ON en.file = sv.file AND en.pos = sv.pos)
GROUP BY 1
"""

_PAIR_COUNTS = f"""
{_KEPT},
positions AS (SELECT unnest(en_tokens) AS en_word, unnest(sv_tokens) AS sv_word FROM kept),
counts AS (SELECT en_word, sv_word, count(*)::BIGINT AS n FROM positions GROUP BY 1, 2)
"""

TRANSLATION_PAIR_COUNTS_SQL = f"""
{_PAIR_COUNTS}
SELECT en_word, sv_word, n FROM counts
"""

TRANSLATION_PAIRS_SQL = f"""
{_PAIR_COUNTS}
SELECT rank::INTEGER AS rank, en_word, sv_word, n FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, en_word, sv_word) AS rank FROM counts)
WHERE rank <= 100
"""

BEST_TRANSLATION_PER_WORD_SQL = f"""
{_PAIR_COUNTS},
ranked AS (
  SELECT en_word, sv_word, n, sum(n) OVER (PARTITION BY en_word) AS en_total,
         row_number() OVER (PARTITION BY en_word ORDER BY n DESC, sv_word) AS r
  FROM counts)
SELECT en_word, sv_word, n, en_total::BIGINT AS en_total, n / en_total AS share
FROM ranked WHERE r = 1
"""

TRANSLATION_REPORT_LINES_SQL = f"""
{_PAIR_COUNTS}
SELECT rank::INTEGER AS rank,
       'Translation of " ' || en_word || ' " is ' || sv_word
       || ' . With occurences with count = ' || n::VARCHAR AS line
FROM (SELECT *, row_number() OVER (ORDER BY n DESC, en_word, sv_word) AS rank FROM counts)
WHERE rank <= 100
"""
