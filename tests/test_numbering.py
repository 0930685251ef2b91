"""Dense numbering that does not depend on partitioning or file splits."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from wordgap.operators.numbering import dense_index
from wordgap.plans import corpus


def test_dense_index_matches_row_number_for_any_partitioning(spark):
    rows = [(g, i % 7, f"v{i % 3}") for g in ("x", "y") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k int, v string")
    expected = df.withColumn("i", F.row_number().over(
        Window.partitionBy("g").orderBy("k", "v")) - 1)
    for parts in (1, 3, 11):
        got = dense_index(df.repartition(parts), ["k", "v"], "i", partition_by=["g"], num_partitions=5)
        # Equal keys may swap places; the multiset of (group, key, index) is fixed.
        assert sorted(got.collect()) == sorted(expected.select("g", "k", "v", "i").collect())


def test_number_lines_runs_densely_per_language(spark):
    rows = corpus.number_lines(spark, tables_dir("odd")).collect()
    for lang in ("en", "sv"):
        mine = sorted((r.path, r.pos, r.line_no) for r in rows if r.lang == lang)
        assert [r[2] for r in mine] == list(range(len(mine)))


def test_attach_by_position_pairs_rows_in_order(spark):
    from wordgap.operators.numbering import attach_by_position
    left = spark.createDataFrame([(i, f"l{i}") for i in (5, 1, 3, 9)], "k int, a string").repartition(3)
    right = spark.createDataFrame([(i, f"r{i}") for i in (20, 10, 30)], "j int, b string").repartition(2)
    rows = attach_by_position(left, right, ["k"], ["j"]).collect()
    assert [(r.a, r.b) for r in rows] == [("l1", "r10"), ("l3", "r20"), ("l5", "r30")]


def test_dense_index_with_many_small_ranges(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(2_000)], "g int, v int").repartition(7)
    got = dense_index(df, ["g", "v"], "i", rows_per_range=90).collect()
    assert sorted(r.i for r in got) == list(range(2_000))
    assert [r.i for r in sorted(got, key=lambda r: (r.g, r.v))] == list(range(2_000))
