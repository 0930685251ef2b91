"""Pay-gap reporting over employer returns and industry sections.

``gap_reports`` has one row per submitted return; ``sic_sections`` maps
inclusive ranges of two-digit divisions to 21 industry sections.  The
sections table is a fixed-size dimension, so it is always broadcast; the
returns are never shuffled for it.

Extremes keep every tie; global ones are uncorrelated scalar subqueries
(a small aggregate job, then a plain filter), per-section ones are a hash
aggregate joined back.  Ratios divide by all rows, rows without a figure
included, with ``try_divide`` so an empty table gives null.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordgap.functions.codes import code_is_dormant, code_is_integer, division, first_code
from wordgap.functions.posts import utc_day
from wordgap.operators.numbering import dense_index
from wordgap.operators.relational import latest_per_key, range_join, rows_at_extreme, \
    rows_at_group_extreme
from wordgap.session import checkpointed, job_dir
from wordgap.sources.catalog import replace_table
from wordgap.sources.files import read_csv, write_csv
from wordgap.sources.results import materialize
from wordgap.sources.tables import GAP_REPORTS, SIC_SECTIONS, read_table


MEAN = "diff_mean_hourly_percent"
MEDIAN = "diff_median_hourly_percent"
METRICS = (("mean", MEAN), ("median", MEDIAN))
RETURN_KEY = ["employer_id", "due_date"]


def gap_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pay-gap returns table."""
    return read_table(spark, tables_dir, GAP_REPORTS)


def sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The industry-section table of inclusive division ranges."""
    return read_table(spark, tables_dir, SIC_SECTIONS)


# ---------------------------------------------------------------- extremes

def _extreme_rows(df: DataFrame, how: str, nonzero: bool) -> DataFrame:
    parts = []
    for metric, col in METRICS:
        m = F.col(col)
        where = m.isNotNull() & (m != 0) if nonzero else m.isNotNull()
        rows = rows_at_extreme(df, F.abs(m), how, where)
        parts.append(rows.select(F.lit(metric).alias("metric"), "employer_id", "employer_name",
                                 m.alias("gap")))
    return parts[0].unionByName(parts[1])


def largest_gap_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns with the largest absolute mean and median gaps, all ties kept."""
    return _extreme_rows(gap_reports(spark, tables_dir), "max", nonzero=False)


def smallest_gap_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns with the smallest absolute gaps, zero included, all ties kept."""
    return _extreme_rows(gap_reports(spark, tables_dir), "min", nonzero=False)


def smallest_nonzero_gap_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns with the smallest non-zero absolute gaps, all ties kept."""
    return _extreme_rows(gap_reports(spark, tables_dir), "min", nonzero=True)


# ---------------------------------------------------------------- totals

def _share(condition: Column) -> Column:
    return F.try_divide(F.count_if(condition) * F.lit(100.0), F.count(F.lit(1)))


def overall_mean(df: DataFrame, col: str = MEAN) -> DataFrame:
    """Sum of magnitudes over the count of all rows (not ``avg``)."""
    return df.agg(F.try_divide(F.sum(F.abs(F.col(col))), F.count(F.lit(1)).cast("double"))
                  .alias("overall_average"))


def overall_mean_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overall mean gap, also written as a one-row CSV folder with a header."""
    run = job_dir(spark, "overall_mean_gap")
    result = materialize(spark, overall_mean(gap_reports(spark, tables_dir)),
                         "overall_mean_gap", run_dir=run)
    write_csv(result.coalesce(1), f"{run}/csv", mode="error")
    return result


def negative_gap_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of all returns whose mean gap is negative (favours women)."""
    return gap_reports(spark, tables_dir).agg(_share(F.col(MEAN) < 0).alias("percentage"))


BONUS_METRICS = (("mean_bonus", "diff_mean_bonus_percent"), ("median_bonus", "diff_median_bonus_percent"))


def pay_gap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All summary figures of the hourly gaps from one scan and one aggregate."""
    return summarize_gaps(gap_reports(spark, tables_dir), METRICS)


def bonus_gap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same summary for the mean and median bonus gaps."""
    return summarize_gaps(gap_reports(spark, tables_dir), BONUS_METRICS)


def summarize_gaps(df: DataFrame, metrics) -> DataFrame:
    """Per metric: row and null counts, magnitude extremes, total, average, negative share."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for metric, col in metrics:
        m = F.col(col)
        aggs += [
            F.count_if(m.isNull()).alias(f"{metric}_n_null"),
            F.max(F.abs(m)).alias(f"{metric}_max_abs"),
            F.min(F.abs(m)).alias(f"{metric}_min_abs"),
            F.min(F.when(m != 0, F.abs(m))).alias(f"{metric}_min_nonzero_abs"),
            F.sum(F.abs(m)).alias(f"{metric}_abs_total"),
            F.count_if(m < 0).alias(f"{metric}_negative"),
        ]
    n = F.col("n_rows")
    figures = [F.struct(
        F.lit(metric).alias("metric"), n.alias("n_rows"),
        *(F.col(f"{metric}_{name}").alias(name)
          for name in ("n_null", "max_abs", "min_abs", "min_nonzero_abs", "abs_total")),
        F.try_divide(F.col(f"{metric}_abs_total"), n.cast("double")).alias("overall_average"),
        F.try_divide(F.col(f"{metric}_negative") * F.lit(100.0), n).alias("negative_percentage"))
        for metric, _ in metrics]
    # One row of aggregates turns into one row per metric, so the table is read once.
    return df.agg(*aggs).select(F.inline(F.array(*figures)))


# ---------------------------------------------------------------- sectors

def _code_columns(df: DataFrame) -> DataFrame:
    codes = F.col("sic_codes")
    first = first_code(codes)
    problem = (F.when(codes.isNull(), "no_codes")
               .when(~code_is_integer(first), "bad_code")
               .when(code_is_dormant(first), "dormant")
               .when(division(codes).isNull(), "bad_division"))
    return df.withColumn("_problem", problem).withColumn("division", division(codes))


def sector_of_returns(df: DataFrame, sectors: DataFrame, how: str = "inner") -> DataFrame:
    """Returns joined to every section whose range holds their division.

    Rows with a code problem never match; with ``how='left'`` they and the
    unmatched rows come back with a null ``sector_id`` and their ``_problem``.
    """
    coded = _code_columns(df)
    dim = sectors.select("sector_id", "min_division", "max_division")
    if how == "inner":
        coded = coded.where(F.col("_problem").isNull())
        joined = range_join(coded, dim, "division", "min_division", "max_division")
        return joined.drop("_problem", "min_division", "max_division")
    joined = range_join(coded, dim, "division", "min_division", "max_division", how="left",
                        only_if=coded["_problem"].isNull())
    return joined.drop("min_division", "max_division")


def assign_sectors(df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Returns with the division and section of their first industry code."""
    return sector_of_returns(df, sectors).select(
        "employer_id", "employer_name", "date_submitted", MEAN, "division", "sector_id")


def assign_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each return with its industry section; returns without one drop."""
    return assign_sectors(gap_reports(spark, tables_dir), sections(spark, tables_dir))


def unassigned_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns that get no section, with the first reason that applies."""
    joined = sector_of_returns(gap_reports(spark, tables_dir), sections(spark, tables_dir), "left")
    reason = F.coalesce(F.col("_problem"), F.lit("no_section"))
    return joined.where(F.col("sector_id").isNull()).select(
        "employer_id", "employer_name", "date_submitted", "sic_codes", reason.alias("reason"))


def _named(totals: DataFrame, sectors: DataFrame) -> DataFrame:
    return totals.join(F.broadcast(sectors.select("sector_id", "sector")), "sector_id")


def sector_totals(assigned: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per section: summed absolute mean gap and named returns, with the section name."""
    totals = assigned.groupBy("sector_id").agg(
        F.sum(F.abs(F.col(MEAN))).alias("total_abs_gap"),
        F.count("employer_name").alias("n_companies"))
    return _named(totals, sectors)


def sector_gap_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed absolute mean gap of each section, with its name."""
    sectors = sections(spark, tables_dir)
    assigned = assign_sectors(gap_reports(spark, tables_dir), sectors)
    return sector_totals(assigned, sectors).select("sector_id", "sector", "total_abs_gap")


def sector_gap_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections by summed absolute mean gap ascending (nulls first, then sector_id)."""
    sectors = sections(spark, tables_dir)
    assigned = assign_sectors(gap_reports(spark, tables_dir), sectors)
    return (sector_totals(assigned, sectors)
            .select("sector_id", "sector", "total_abs_gap", "n_companies")
            .orderBy(F.col("total_abs_gap").asc_nulls_first(), F.col("sector_id").asc()))


def largest_gap_per_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each section, the returns with the largest absolute mean gap."""
    assigned = assign_sector(spark, tables_dir).where(F.col(MEAN).isNotNull())
    top = rows_at_group_extreme(assigned, ["sector_id"], F.abs(F.col(MEAN)), "max")
    return top.select("sector_id", "employer_id", "employer_name", F.col(MEAN).alias("gap"))


def negative_gap_share_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per section, the percentage of returns with a negative mean gap."""
    assigned = assign_sector(spark, tables_dir)
    return assigned.groupBy("sector_id").agg(
        F.count(F.lit(1)).alias("n_rows"), _share(F.col(MEAN) < 0).alias("percentage"))


def approx_sector_gap_median(spark: SparkSession, tables_dir: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Per section, a median from a quantile sketch with rank error n / accuracy."""
    assigned = assign_sector(spark, tables_dir).where(F.col(MEAN).isNotNull())
    return assigned.groupBy("sector_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(MEAN, 0.5, accuracy).alias("approx_median"))


# ---------------------------------------------------------------- current returns

def current_returns(df: DataFrame) -> DataFrame:
    """One return per (employer_id, due_date): the latest submission.

    Identical copies collapse, and ties on ``date_submitted`` are broken by
    the other columns, so merging again or in another order gives the same
    table.
    """
    return latest_per_key(df, RETURN_KEY, "date_submitted")


def upsert_returns(spark: SparkSession, incoming: DataFrame, table: str, location: str) -> DataFrame:
    """Merge returns into the current-returns table ``table``.

    The table is copy-on-write: the merged contents go to a new folder below
    ``location``, and the catalog entry is pointed there once they are written.
    Readers never see a half-written table, a failed merge leaves the table as
    it was, and earlier versions stay untouched.
    """
    if spark.catalog.tableExists(table):
        incoming = spark.table(table).unionByName(incoming.select(*spark.table(table).columns))
    merged = current_returns(incoming)
    version = f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    return replace_table(spark, merged, table, version)


def latest_gap_reports(spark: SparkSession, tables_dir: str,
                       table: str | None = None) -> DataFrame:
    """Merge all returns into the current-returns table of their folder and return it.

    Returns that the table already holds stay unless a later one replaces them.
    Without ``table``, its name is derived from the folder.
    """
    location = job_dir(spark, "latest_gap_reports")
    folder = zlib.crc32(tables_dir.rstrip("/").encode())
    table = table or f"current_gap_returns_{folder:08x}"
    return upsert_returns(spark, gap_reports(spark, tables_dir), table, location)


def return_versions(returns: DataFrame) -> DataFrame:
    """Every version of each return, with its period and its change from the one before."""
    rest = [c for c in returns.columns if c not in (*RETURN_KEY, "date_submitted")]
    versions = Window.partitionBy(*RETURN_KEY).orderBy(
        F.col("date_submitted").asc_nulls_first(), *(F.col(c).asc_nulls_first() for c in rest))
    following = F.lead("date_submitted").over(versions)
    number = F.row_number().over(versions)
    latest = F.lead(F.lit(1)).over(versions).isNull()
    return returns.distinct().select(
        *RETURN_KEY, number.alias("version"), F.col("date_submitted").alias("valid_from"),
        following.alias("valid_to"), latest.alias("is_current"),
        F.col(MEAN).alias("mean_gap"), F.col(MEDIAN).alias("median_gap"),
        (F.col(MEAN) - F.lag(MEAN).over(versions)).alias("mean_change"),
        (F.col(MEDIAN) - F.lag(MEDIAN).over(versions)).alias("median_change"))


def gap_report_history(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge all returns into the history table of their folder; return every version.

    The table keeps each distinct return once, whatever the order and number of
    loads.  Without ``table``, its name is derived from the folder.
    """
    folder = zlib.crc32(tables_dir.rstrip("/").encode())
    table = table or f"gap_return_history_{folder:08x}"
    returns = gap_reports(spark, tables_dir)
    if spark.catalog.tableExists(table):
        returns = spark.table(table).unionByName(returns.select(*spark.table(table).columns))
    location = f"{job_dir(spark, 'gap_report_history')}/{table}"
    return return_versions(replace_table(spark, returns.distinct(), table, location))


def reporting_year(due_date: Column | str) -> Column:
    """The year before the (UTC) year of the due date."""
    return (F.year(utc_day(due_date)) - 1).cast("int")


def sector_gap_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting year and section: named returns, total and mean absolute gap."""
    sectors = sections(spark, tables_dir)
    current = current_returns(gap_reports(spark, tables_dir))
    assigned = sector_of_returns(current, sectors).withColumn("year", reporting_year("due_date"))
    m = F.abs(F.col(MEAN))
    totals = assigned.groupBy("year", "sector_id").agg(
        F.count("employer_name").alias("n_companies"),
        F.sum(m).alias("total_abs_gap"), F.avg(m).alias("mean_abs_gap"))
    return _named(totals, sectors).select("year", "sector_id", "sector", "n_companies",
                                          "total_abs_gap", "mean_abs_gap")


def employer_gap_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year change of each employer's mean gap over current returns.

    One window per employer (a handful of years, never a hot group) yields the
    previous year's figure without a self-join.
    """
    current = current_returns(gap_reports(spark, tables_dir)) \
        .withColumn("year", reporting_year("due_date"))
    per_year = latest_per_key(current.select("employer_id", "year", "due_date", MEAN),
                              ["employer_id", "year"], "due_date").where(F.col(MEAN).isNotNull())
    w = Window.partitionBy("employer_id").orderBy("year")
    with_prev = per_year.select(
        "employer_id", "year", F.col(MEAN).alias("gap"),
        F.lag("year").over(w).alias("_prev_year"), F.lag(MEAN).over(w).alias("prev_gap"))
    return with_prev.where(F.col("_prev_year") == F.col("year") - 1).select(
        "employer_id", "year", "prev_gap", "gap", (F.col("gap") - F.col("prev_gap")).alias("change"))


def employer_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense index over (employer_id, date_submitted, every other column), nulls first."""
    df = gap_reports(spark, tables_dir)
    rest = [c for c in df.columns if c not in ("employer_id", "date_submitted")]
    order = ["employer_id", "date_submitted", *rest]
    indexed = dense_index(df, order, "row_index")
    return indexed.select("row_index", "employer_id", "date_submitted", "employer_name")


def gap_reports_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the returns as a CSV folder and read them back with their own schema."""
    df = gap_reports(spark, tables_dir)
    path = f"{job_dir(spark, 'gap_reports_csv_roundtrip')}/csv"
    write_csv(df, path)
    return read_csv(spark, path, schema=df.schema)


QUARTILES = ("lower", "lower_middle", "upper_middle", "top")


def quartile_shares_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per section, the average share of women in each pay quartile of current returns.

    Averages ignore returns without the figure; ``n_returns`` counts every
    current return assigned to the section.
    """
    sectors = sections(spark, tables_dir)
    current = current_returns(gap_reports(spark, tables_dir))
    assigned = sector_of_returns(current, sectors)
    shares = assigned.groupBy("sector_id").agg(
        F.count(F.lit(1)).alias("n_returns"),
        *[F.avg(f"female_{q}_quartile").alias(f"female_{q}") for q in QUARTILES])
    return _named(shares, sectors).select(
        "sector_id", "sector", "n_returns", *[f"female_{q}" for q in QUARTILES])


CUBE = ("year", "sector_id", "employer_size")


def _cube_figures(returns: DataFrame, sets: list[list[str]]) -> DataFrame:
    """The figures of every group of each of the grouping ``sets``."""
    m = F.col(MEAN)
    grouped = [(F.grouping(name) == 0).alias(flag)
               for name, flag in zip(CUBE, ("by_year", "by_sector", "by_size"))]
    return returns.groupingSets(sets, *CUBE).agg(
        *grouped, F.count(F.lit(1)).alias("n_returns"), F.avg(F.abs(m)).alias("mean_abs_gap"),
        F.median(m).alias("median_gap"), _share(m < 0).alias("negative_percentage"))


def pay_gap_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of current returns by year, section and size, with all subtotals and the total.

    The flags tell which of the three a row groups by.  A return without a section
    counts under a null one.  Rows that don't group by section come from the returns
    before sections are joined, so a return in several sections counts once there.
    """
    current = checkpointed(current_returns(gap_reports(spark, tables_dir)).select(
        reporting_year("due_date").alias("year"), "employer_size", "sic_codes", MEAN))
    by_section = sector_of_returns(current, sections(spark, tables_dir), "left").select(*CUBE, MEAN)
    sets = [[], ["year"], ["employer_size"], ["year", "employer_size"]]
    figures = _cube_figures(by_section, [["sector_id", *rest] for rest in sets]).unionByName(
        _cube_figures(current.withColumn("sector_id", F.lit(None).cast("string")), sets))
    return figures.select("by_year", "by_sector", "by_size", *CUBE, "n_returns", "mean_abs_gap",
                          "median_gap", "negative_percentage")


def gap_filing_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employer and reporting year, whether the return came on time, late or not at all.

    An employer's record runs from its first year to the latest year of all.  Each
    filed year also stands for the missing ones that follow it, which gives these
    without a join.
    """
    returns = gap_reports(spark, tables_dir).select(
        "employer_id", "due_date", "date_submitted", reporting_year("due_date").alias("year"))
    latest = returns.select(F.max("year")).scalar()
    first = F.min(F.struct("date_submitted", (-F.unix_micros("due_date")).alias("order"), "due_date"))
    filed = returns.groupBy("employer_id", "year").agg(first.alias("first"))
    following = F.lead("year").over(Window.partitionBy("employer_id").orderBy("year"))
    until = filed.withColumn("until", F.coalesce(following - 1, latest))
    years = until.select("employer_id", F.col("year").alias("filed"), "first",
                         F.explode(F.sequence("year", "until")).alias("year"))
    missed = F.col("year") - F.col("filed")
    submitted = F.when(missed == 0, F.col("first.date_submitted"))
    late = F.greatest(F.lit(0), F.date_diff(utc_day(submitted), utc_day("first.due_date")))
    late = F.when(missed == 0, late)
    return years.select(
        "employer_id", "year",
        F.when(missed > 0, "missing").when(late > 0, "late").otherwise("on time").alias("status"),
        submitted.alias("first_submitted"), late.alias("days_late"), missed.alias("missed_in_row"))
