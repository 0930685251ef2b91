"""Pay-gap summaries and sector assignment on a small made-up register."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from wordgap.plans import paygap

GAPS = ("employer_id bigint, employer_name string, sic_codes string, diff_mean_hourly_percent double, "
        "diff_median_hourly_percent double, due_date timestamp, date_submitted timestamp")
DUE = dt.datetime(2018, 4, 4)
SENT = dt.datetime(2018, 3, 1)
EMPLOYERS = [
    (1, "Alder", "62020,\n70100", 10.0, 5.0),
    (2, "Birch", "1", -40.0, 0.0),
    (3, "Cedar", "1110", 40.0, -2.0),
    (4, "Dogwood", "", 0.0, 2.0),
    (5, "Elm", "62090", -2.5, 30.0),
    (6, "Fir", "10110", None, None),
    (7, "Gum", "99999", 7.5, -30.0),
]
SECTORS = [("A", "Farming", 1, 3), ("C", "Making", 10, 33), ("J", "Information", 58, 63)]


@pytest.fixture
def folder(make_tables):
    rows = [(i, n, c, m, md, DUE, SENT) for i, n, c, m, md in EMPLOYERS]
    return make_tables(gap_reports=(rows, GAPS),
                       sic_sections=(SECTORS, "sector_id string, sector string, min_division int, "
                                              "max_division int"))


def _names(df):
    return sorted((r.metric, r.employer_name) for r in df.collect())


def test_extremes_keep_ties(spark, folder):
    assert _names(paygap.largest_gap_employers(spark, folder)) == [
        ("mean", "Birch"), ("mean", "Cedar"), ("median", "Elm"), ("median", "Gum")]
    assert _names(paygap.smallest_gap_employers(spark, folder)) == [
        ("mean", "Dogwood"), ("median", "Birch")]
    assert _names(paygap.smallest_nonzero_gap_employers(spark, folder)) == [
        ("mean", "Elm"), ("median", "Cedar"), ("median", "Dogwood")]


def test_ratios_divide_by_all_rows(spark, folder):
    assert paygap.overall_mean_gap(spark, folder).first()[0] == pytest.approx(100 / 7)
    assert paygap.negative_gap_share(spark, folder).first()[0] == pytest.approx(200 / 7)


def test_sectors_follow_each_employer(spark, folder):
    got = sorted((r.employer_name, r.sector_id) for r in paygap.assign_sector(spark, folder).collect())
    assert got == [("Alder", "J"), ("Cedar", "A"), ("Elm", "J"), ("Fir", "C")]
    ranking = [(r.sector_id, r.total_abs_gap, r.n_companies)
               for r in paygap.sector_gap_ranking(spark, folder).collect()]
    assert ranking == [("C", None, 1), ("J", 12.5, 2), ("A", 40.0, 1)]
    reasons = sorted((r.employer_name, r.reason) for r in paygap.unassigned_employers(spark, folder).collect())
    assert reasons == [("Birch", "dormant"), ("Dogwood", "bad_code"), ("Gum", "no_section")]


def test_division_rule(spark):
    from wordgap.functions.codes import division
    cases = ["62020", "1110", "01110", "12", "123", "123,456", "1,84110", "abc", " 7010O"]
    df = spark.createDataFrame([(c,) for c in cases], "c string")
    got = [r.d for r in df.select(division("c").alias("d")).collect()]
    assert got == [62, 1, 1, 12, 123, None, None, None, 70]


def test_upsert_is_idempotent_and_order_free(spark):
    folder = tables_dir("odd")
    reports = paygap.gap_reports(spark, folder)
    once = paygap.latest_gap_reports(spark, folder, table="current_test").collect()
    location = "file:" + __import__("tempfile").mkdtemp(prefix="wordgap-upsert-")
    spark.sql("DROP TABLE IF EXISTS current_test2")
    first, second = reports.randomSplit([0.5, 0.5], seed=7)
    paygap.upsert_returns(spark, second, "current_test2", location)
    paygap.upsert_returns(spark, first, "current_test2", location)
    twice = paygap.upsert_returns(spark, reports, "current_test2", location).collect()
    assert sorted(once, key=str) == sorted(twice, key=str)
    keys = [(r.employer_id, r.due_date) for r in once]
    assert len(keys) == len(set(keys))


def test_returns_in_the_table_survive_other_returns_and_failed_merges(spark):
    reports = paygap.gap_reports(spark, tables_dir("odd"))
    some = reports.where("employer_id % 2 = 0").limit(20).collect()
    new = reports.where("employer_id % 2 = 1").limit(20).collect()
    location = "file:" + __import__("tempfile").mkdtemp(prefix="wordgap-upsert-")
    one = spark.createDataFrame(some, reports.schema)
    two = spark.createDataFrame(new, reports.schema)
    before = paygap.upsert_returns(spark, one, "current_test3", location).collect()
    broken = two.withColumn("employer_name", F.raise_error(F.lit("made up")).cast("string"))
    with pytest.raises(PySparkException):
        paygap.upsert_returns(spark, broken, "current_test3", location)
    assert sorted(spark.table("current_test3").collect(), key=str) == sorted(before, key=str)
    after = paygap.upsert_returns(spark, two, "current_test3", location).collect()
    assert {r.employer_id for r in after} == {r.employer_id for r in some + new}


def test_current_returns_keep_what_their_folder_held_before(spark, tmp_path):
    reports = paygap.gap_reports(spark, tables_dir("odd"))
    folder = str(tmp_path / "returns")
    table = f"{folder}/gap_reports.parquet"
    reports.where("employer_id % 2 = 0").write.parquet(table)
    first = {r.employer_id for r in paygap.latest_gap_reports(spark, folder).collect()}
    reports.where("employer_id % 2 = 1").write.mode("overwrite").parquet(table)
    second = {r.employer_id for r in paygap.latest_gap_reports(spark, folder).collect()}
    assert first and first < second


def test_csv_roundtrip_loses_nothing(spark):
    folder = tables_dir("odd")
    original = paygap.gap_reports(spark, folder)
    back = paygap.gap_reports_csv_roundtrip(spark, folder)
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_approx_median_rank_bound(spark):
    folder = tables_dir("odd")
    assigned = paygap.assign_sector(spark, folder).where("diff_mean_hourly_percent IS NOT NULL")
    values = {}
    for r in assigned.collect():
        values.setdefault(r.sector_id, []).append(r.diff_mean_hourly_percent)
    for r in paygap.approx_sector_gap_median(spark, folder).collect():
        vs = sorted(values[r.sector_id])
        n = len(vs)
        assert r.n == n and r.approx_median in vs
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.approx_median]
        assert any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)
