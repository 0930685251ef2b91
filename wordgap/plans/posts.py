"""Raw JSON post lines: parsing, quarantine, de-duplication and keyword counts.

``tweet_lines`` holds landing files line by line (``source_file, line_no,
received_at, raw``).  Every query parses a line once (see
:mod:`wordgap.functions.posts`); keyword counting filters each post's token
array to the keywords before exploding, prepends one ``TotalCount`` label per
original post, and counts with a single partial-then-final aggregate.  A
heavy account or a hot keyword is reduced on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordgap.functions.posts import (KEYWORDS, POST_FIELDS, TOTAL_LABEL, keyword_tokens,
                                     parse_object, parse_raw, post_columns, post_tokens, utc_day,
                                     utc_hour)
from wordgap.functions.text import is_blank, space_pieces
from wordgap.operators.relational import evaluate_once, top_k
from wordgap.session import job_dir
from wordgap.sources.catalog import point_table, replace_table
from wordgap.sources.files import read_landing_lines, read_numbered_lines, write_key_counts
from wordgap.sources.results import materialize
from wordgap.sources.tables import PRONOUN_LIST, TWEET_ARCHIVE, TWEET_LINES, read_table


LINE_KEY = ["source_file", "line_no", "received_at"]
POST_COLUMNS = ["source_file", "line_no", "received_at", "post_id", "created_at", "user_id",
                "screen_name", "lang", "text", "is_repost", "repost_of"]


def raw_lines(spark: SparkSession, tables_dir: str, spread: bool = True) -> DataFrame:
    """The raw post lines, spread over the cores when they are one split.

    Jobs with only light per-row work before their aggregate read them with
    ``spread=False``, which saves that extra shuffle.
    """
    return read_table(spark, tables_dir, TWEET_LINES, spread=spread)


def classify_lines(lines: DataFrame, wanted=POST_FIELDS) -> DataFrame:
    """Lines with ``kind`` and the ``wanted`` post columns (null unless kind is post).

    The line is parsed once.  The parsed columns come out of a one-row
    ``inline`` generator, which Catalyst cannot push filters through, so a
    later filter on ``kind`` does not repeat the JSON parse below itself.
    """
    parsed = lines.select(*LINE_KEY, "raw", parse_raw("raw", wanted).alias("_p"))
    p = F.col("_p")
    return evaluate_once(parsed, [*LINE_KEY, "raw"],
                         [p["kind"].alias("kind"), *post_columns(p, wanted)])


def parse_posts(lines: DataFrame, wanted=POST_FIELDS) -> DataFrame:
    """Typed rows for every line that is a JSON object without a delete key."""
    return classify_lines(lines, wanted).where(F.col("kind") == "post") \
        .select(*LINE_KEY, *wanted)


def parse_objects(lines: DataFrame, wanted=POST_FIELDS) -> DataFrame:
    """Typed rows for every line that is a JSON object, delete notices included."""
    return classify_lines(lines, wanted).where(F.col("kind").isin("post", "notice")) \
        .select(*LINE_KEY, *wanted)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not posts: ``blank``, ``malformed`` or ``notice``, raw unchanged."""
    return (classify_lines(lines, ()).where(F.col("kind") != "post")
            .select("source_file", "line_no", F.col("kind").alias("reason"), "raw"))


def parse_tweets(spark: SparkSession, tables_dir: str, posts_table: str = "posts",
                 quarantine_table: str = "posts_quarantine") -> DataFrame:
    """Parse the raw lines once into a posts table and a quarantine table.

    One scan and one parse: the classified lines are written once,
    partitioned by ``kind``.  The ``kind=post`` partition becomes the posts
    table; the other partitions (blank, malformed, notice) are small and are
    copied into the quarantine table with their reason.  Both are catalog
    tables over the new run folder.  Returns the posts table.
    """
    run = job_dir(spark, "parse_tweets")
    classified = classify_lines(raw_lines(spark, tables_dir)).select(
        *POST_COLUMNS, F.when(F.col("kind") != "post", F.col("raw")).alias("raw"), "kind")
    classified.write.mode("error").partitionBy("kind").parquet(f"{run}/lines")
    written = spark.read.parquet(f"{run}/lines")
    bad = written.where(F.col("kind") != "post").select(
        "source_file", "line_no", F.col("kind").alias("reason"), "raw")
    replace_table(spark, bad, quarantine_table, f"{run}/quarantine")
    return point_table(spark, posts_table, f"{run}/lines/kind=post",
                       classified.select(*POST_COLUMNS).schema)


def import_posts(spark: SparkSession, folder: str,
                 quarantine_table: str = "imported_quarantine") -> DataFrame:
    """Read raw post files below ``source_file=<name>`` into typed posts.

    A line's number counts from 0 within its file, blank lines included.  Lines
    that aren't posts go to the catalog table ``quarantine_table`` with their
    reason.  The files are read and parsed once.
    """
    run = job_dir(spark, "import_posts")
    lines = (read_numbered_lines(spark, folder, per_file=True, named_by=["source_file"])
             .withColumnRenamed("line", "raw").withColumn("received_at", F.lit(None).cast("timestamp")))
    columns = [c for c in POST_COLUMNS if c != "received_at"]
    classified = classify_lines(lines).select(
        *columns, F.when(F.col("kind") != "post", F.col("raw")).alias("raw"), "kind")
    classified.write.mode("error").partitionBy("kind").parquet(f"{run}/lines")
    written = spark.read.schema(classified.schema).parquet(f"{run}/lines")
    bad = written.where(F.col("kind") != "post").select(
        "source_file", "line_no", F.col("kind").alias("reason"), "raw")
    replace_table(spark, bad, quarantine_table, f"{run}/quarantine")
    return written.where(F.col("kind") == "post").select(*columns)


def read_post_files(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Landing files of JSON lines as ``(raw, id, text)`` rows of their objects.

    Blank lines are skipped.  A line that is not a JSON object fails the job
    with ``on_error='fail'`` and is left out with ``on_error='skip'``; delete
    notices are left out either way.
    """
    if on_error not in ("fail", "skip"):
        raise ValueError("on_error must be 'fail' or 'skip'")
    lines = read_landing_lines(spark, path)
    c = classify_lines(lines, ("post_id", "text")).where(F.col("kind") != "blank")
    if on_error == "fail":
        c = c.withColumn("kind", F.when(F.col("kind") == "malformed", F.raise_error(
            F.concat(F.lit("not a JSON object: "), F.col("source_file"), F.lit(":"),
                     F.col("line_no").cast("string")))).otherwise(F.col("kind")))
    return c.where(F.col("kind") == "post").select(
        "raw", F.col("post_id").alias("id"), "text")


def bad_tweet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that are not posts, with the reason."""
    return quarantine_lines(raw_lines(spark, tables_dir))


def earliest_copy(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null ``key``: earliest received, then file, then line.

    Rows with a null key are all kept: each gets a group of its own from a
    unique row id, so one window over one scan handles both kinds.  The
    ``row_number() = 1`` filter is planned with a partial group limit before
    the shuffle, so a post delivered many times is reduced on the map side.
    """
    order = [F.col("received_at").asc(), F.col("source_file").asc(), F.col("line_no").asc()]
    own = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    tagged = df.withColumn("_own", own)
    w = Window.partitionBy(key, "_own").orderBy(*order)
    return (tagged.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .drop("_rn", "_own"))


def dedupe_tweets(spark: SparkSession, tables_dir: str, table: str = "unique_posts") -> DataFrame:
    """One row per post id (earliest delivery wins), written as the catalog table ``table``."""
    posts = parse_posts(raw_lines(spark, tables_dir))
    location = f"{job_dir(spark, 'dedupe_tweets')}/{table}"
    return replace_table(spark, earliest_copy(posts, "post_id"), table, location)


def raw_line_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: arrival time, lines and blank lines."""
    lines = raw_lines(spark, tables_dir, spread=False)
    return lines.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_blank("raw")).alias("n_blank"))


def load_raw_tweets(spark: SparkSession, tables_dir: str, table: str = "json_table") -> DataFrame:
    """Copy the raw lines into a one-column table ``json``, replacing its contents."""
    raw = raw_lines(spark, tables_dir).select(F.col("raw").alias("json"))
    return replace_table(spark, raw, table, f"{job_dir(spark, 'load_raw_tweets')}/{table}")


# ---------------------------------------------------------------- originals

def original_posts(lines: DataFrame, extra=()) -> DataFrame:
    """Objects without a repost key and with string text, plus their tokens.

    Lines that are blank or malformed, and objects that lack text, as delete
    notices do, are skipped.
    ``extra`` names further post columns to keep.
    """
    posts = parse_objects(lines, ("text", "is_repost", *extra))
    return (posts.where(~F.col("is_repost") & F.col("text").isNotNull())
            .withColumn("tokens", post_tokens("text")))


def count_keywords(originals: DataFrame, by: list[str] | None = None,
                   keywords=KEYWORDS) -> DataFrame:
    """Keyword occurrences plus a ``TotalCount`` row of originals, per ``by``.

    Each post contributes its total label and its keyword tokens in one
    array; a single explode and aggregate count both.
    """
    by = list(by or [])
    words = F.concat(F.array(F.lit(TOTAL_LABEL)), keyword_tokens("tokens", keywords))
    exploded = originals.select(*by, F.explode(words).alias("word"))
    return exploded.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def _bad_original(kind: Column, is_repost: Column, text: Column) -> Column:
    """True for a line the strict count cannot read."""
    return ((kind == "malformed") | ((kind != "blank") & ~is_repost & text.isNull()))


def strict_keyword_counts(lines: DataFrame, keywords=KEYWORDS) -> DataFrame:
    """Keyword counts that fail on the first line that is not a readable post.

    Non-blank lines must be JSON objects, and every object without a repost
    key (delete notices included) must have string text.
    """
    c = classify_lines(lines, ("text", "is_repost"))
    bad = _bad_original(F.col("kind"), F.coalesce(F.col("is_repost"), F.lit(False)), F.col("text"))
    checked = c.where(F.col("kind") != "blank").select(
        F.when(bad, F.raise_error(F.concat(F.lit("unreadable post line: "), F.col("source_file"),
                                           F.lit(":"), F.col("line_no").cast("string"))))
        .otherwise(F.col("text")).alias("text"), "is_repost")
    originals = checked.where(~F.col("is_repost")).withColumn("tokens", post_tokens("text"))
    return count_keywords(originals, keywords=keywords)


def tweet_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict keyword counts of the checked archive; any bad line fails the job.

    The counts are also written as ``word,n`` text lines.
    """
    run = job_dir(spark, "tweet_keyword_counts")
    lines = read_table(spark, tables_dir, TWEET_ARCHIVE, spread=True).withColumn(
        "received_at", F.lit(None).cast("timestamp"))
    counts = materialize(spark, strict_keyword_counts(lines),
                         "tweet_keyword_counts", run_dir=run)
    write_key_counts(counts, f"{run}/text", "word", "n", ",")
    return counts


def _skip_reason() -> Column:
    """Why the lenient count skips a classified line; null for others and for blank lines."""
    lacks_text = ~F.col("is_repost") & F.col("text").isNull()
    return (F.when(F.col("kind") == "malformed", "malformed")
            .when((F.col("kind") == "notice") & lacks_text, "notice")
            .when((F.col("kind") == "post") & lacks_text, "no_text"))


def skipped_lines(lines: DataFrame) -> DataFrame:
    """Lines the lenient count cannot read, with the reason.

    ``malformed`` (not a JSON object), ``notice`` (a delete notice) or
    ``no_text`` (an original whose text is missing or not a string).  Blank
    lines are skipped too, but they are not unreadable and stay out.
    """
    c = classify_lines(lines, ("text", "is_repost"))
    return c.select("source_file", "line_no", "raw", _skip_reason().alias("reason")) \
        .where(F.col("reason").isNotNull())


def tweet_keyword_counts_lenient(spark: SparkSession, tables_dir: str,
                                 quarantine_table: str = "skipped_post_lines") -> DataFrame:
    """Keyword counts skipping unreadable lines.

    The skipped lines go to the catalog table ``quarantine_table`` with their
    reason, and the counts are also written as ``word,n`` text lines.  Lines are
    parsed once: skipped lines, and the keywords of originals, are written side
    by side, and both results are read from there.
    """
    run = job_dir(spark, "tweet_keyword_counts_lenient")
    c = classify_lines(raw_lines(spark, tables_dir), ("text", "is_repost"))
    reason = _skip_reason()
    original = F.col("kind").isin("post", "notice") & ~F.col("is_repost") & F.col("text").isNotNull()
    sorted_out = c.where(reason.isNotNull() | original).select(
        "source_file", "line_no", F.when(reason.isNotNull(), F.col("raw")).alias("raw"),
        reason.alias("reason"), F.when(original, keyword_tokens(post_tokens("text"))).alias("tokens"),
        reason.isNotNull().alias("skipped"))
    sorted_out.write.mode("error").partitionBy("skipped").parquet(f"{run}/lines")
    point_table(spark, quarantine_table, f"{run}/lines/skipped=true",
                sorted_out.select("source_file", "line_no", "raw", "reason").schema)
    originals = spark.read.schema(sorted_out.schema).parquet(f"{run}/lines").where("not skipped")
    counts = materialize(spark, count_keywords(originals), "tweet_keyword_counts_lenient",
                         run_dir=run)
    write_key_counts(counts, f"{run}/text", "word", "n", ",")
    return counts


def unique_tweet_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient counts after reducing lines with the same integer id to the earliest."""
    posts = parse_objects(raw_lines(spark, tables_dir), ("post_id", "text", "is_repost"))
    unique = earliest_copy(posts, "post_id")
    originals = unique.where(~F.col("is_repost") & F.col("text").isNotNull()) \
        .withColumn("tokens", post_tokens("text"))
    return count_keywords(originals)


# ---------------------------------------------------------------- lookup table

LOOKUP_COUNTS = """
SELECT word, count
FROM (SELECT piece AS word, count(*) AS count FROM {pieces} GROUP BY piece)
LEFT SEMI JOIN {lookup} USING (word)
"""


def complete_original_texts(raw: DataFrame, column: str = "json") -> DataFrame:
    """The ``text`` of JSON objects with an id and a text but no repost value.

    A missing field and a JSON null are alike here, so a repost key that holds
    null doesn't make a repost.  Lines that aren't one JSON object are left out.
    """
    fields = ("id", "text", "retweeted_status")
    found = raw.select(parse_object(F.col(column), fields).alias("j")).select(
        F.inline(F.array(F.struct(*(F.try_variant_get(F.col("j")[name], "$", "string").alias(name)
                                    for name in fields)))))
    return found.where("id is not null and text is not null and retweeted_status is null"
                       ).select("text")


def tweet_keyword_counts_sql(spark: SparkSession, tables_dir: str,
                             raw_table: str = "json_table",
                             lookup_table: str = "pronouns_list") -> DataFrame:
    """Occurrences of lookup-table words in complete original posts.

    The raw lines and the lookup words are loaded into catalog tables first.
    Texts are lower-cased and split at single spaces; all pieces are counted,
    and the counts of lookup words are kept, so repeated lookup rows never
    multiply them.
    """
    run = job_dir(spark, "tweet_keyword_counts_sql")
    raw = raw_lines(spark, tables_dir).select(F.col("raw").alias("json"))
    raw = replace_table(spark, raw, raw_table, f"{run}/{raw_table}")
    words = read_table(spark, tables_dir, PRONOUN_LIST).select("word")
    lookup = replace_table(spark, words, lookup_table, f"{run}/{lookup_table}")
    pieces = complete_original_texts(raw).select(
        F.explode(space_pieces(F.lower("text"))).alias("piece"))
    return spark.sql(LOOKUP_COUNTS, pieces=pieces, lookup=lookup)


# ---------------------------------------------------------------- summaries

def tweet_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent tokens of original posts, ranked."""
    originals = original_posts(raw_lines(spark, tables_dir))
    counts = originals.select(F.explode("tokens").alias("word")).groupBy("word") \
        .agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("word").asc()], rank_col="rank") \
        .select("rank", "word", "n")


def keyword_counts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword occurrences and original posts per UTC day of posting."""
    originals = original_posts(raw_lines(spark, tables_dir), ("created_at",)) \
        .where(F.col("created_at").isNotNull())
    dated = originals.withColumn("day", utc_day("created_at"))
    return count_keywords(dated, by=["day"]).select("day", "word", "n")


def keyword_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: original posts and keyword occurrences in them."""
    originals = original_posts(raw_lines(spark, tables_dir), ("user_id",)) \
        .where(F.col("user_id").isNotNull())
    return originals.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum(F.size(keyword_tokens("tokens"))).cast("long").alias("n_keywords"))


def pronoun_next_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words follow each keyword in original posts, and how typical they are of it.

    ``share`` is the pair's part of all pairs of the keyword, and ``lift``
    compares it with the word's part of all pairs.
    """
    last = F.greatest(F.size("tokens") - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice("tokens", 1, last).alias("keyword"),
                              F.slice("tokens", 2, last).alias("next_word"))
    pairs = original_posts(raw_lines(spark, tables_dir)).select(F.inline(F.filter(
        neighbours, lambda pair: pair["keyword"].isin(*KEYWORDS))))
    counts = pairs.groupBy("keyword", "next_word").agg(F.count(F.lit(1)).alias("n"))
    # One row per keyword, so at most as many as there are keywords.
    totals = counts.groupBy("keyword").agg(F.sum("n").alias("of_keyword")).withColumn(
        "of_all", F.sum("of_keyword").over(Window.partitionBy()))
    of_word = F.sum("n").over(Window.partitionBy("next_word"))
    share = F.col("n") / F.col("of_keyword")
    return counts.withColumn("of_word", of_word).join(F.broadcast(totals), "keyword").select(
        "keyword", "next_word", "n", share.alias("share"),
        (share / (F.col("of_word") / F.col("of_all"))).alias("lift"))


def keyword_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword, the original posts holding it at least once."""
    originals = original_posts(raw_lines(spark, tables_dir))
    present = originals.select(F.explode(F.array_distinct(keyword_tokens("tokens"))).alias("word"))
    return present.groupBy("word").agg(F.count(F.lit(1)).alias("n_posts"))


def post_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Originals and reposts per UTC hour of posting."""
    posts = parse_posts(raw_lines(spark, tables_dir), ("created_at", "is_repost")) \
        .where(F.col("created_at").isNotNull())
    return posts.groupBy(utc_hour("created_at").alias("hour")).agg(
        F.count_if(~F.col("is_repost")).alias("n_originals"),
        F.count_if(F.col("is_repost")).alias("n_reposts"))


def arrival_lag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of posting: lines, lines over an hour late, and the largest lag."""
    posts = parse_posts(raw_lines(spark, tables_dir), ("created_at",)) \
        .where(F.col("created_at").isNotNull())
    lag = F.unix_seconds("received_at") - F.unix_seconds("created_at")
    return posts.select(utc_day("created_at").alias("day"), lag.alias("lag_s")).groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("lag_s") > 3600).alias("n_late_1h"),
        F.max("lag_s").alias("max_lag_s"))

