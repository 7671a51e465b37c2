"""Tables stored as folders, very large amounts, line breaks in names, and empty input."""

import os

import pytest
from support import sf_dir

from tillroll.functions import measures
from tillroll.operators import distributions
from tillroll.plans import from_tables as ft
from tillroll.plans import reports
from tillroll.sources import schemas, text


@pytest.fixture
def folder_tables(spark, scratch_dir):
    """The smallest tables, with the drop lines as a folder of part files."""
    source = sf_dir("0.001")
    for name in os.listdir(source):
        if not name.startswith("sales_text_files"):
            os.symlink(os.path.join(source, name), os.path.join(scratch_dir, name))
    lines = spark.read.parquet(os.path.join(source, "sales_text_files.parquet"))
    lines.repartition(3).write.parquet(os.path.join(scratch_dir, "sales_text_files.parquet"))
    return scratch_dir


@pytest.mark.parametrize("query", [ft.ingest_sales_drops, ft.stream_daily_revenue, ft.stream_daily_category_report])
def test_drop_lines_in_a_folder_count_like_one_file(spark, folder_tables, query):
    one, several = query(spark, sf_dir("0.001")), query(spark, folder_tables)
    assert one.count() > 0
    assert one.exceptAll(several).count() == several.exceptAll(one).count() == 0


def test_daily_report_reads_a_folder_of_drop_lines(spark, folder_tables):
    assert [r.row_count > 0 for r in ft.daily_report(spark, folder_tables).collect()] == [True] * 4


def test_large_revenue_is_summed_exactly(spark):
    rows = spark.createDataFrame([(2_000_000_000, 2_147_483_647)] * 3 + [(None, 1), (150, 2)], "cents long, units int")
    sums = rows.select(*measures.measure_columns(rows.cents, rows.units)).agg(*measures.revenue_sums())
    total = sums.select(measures.summed_revenue()).first()[0]
    assert total * 100 == 3 * 2_000_000_000 * 2_147_483_647 + 300


def test_names_with_line_breaks_survive_a_change_of_delimiter(spark, scratch_dir):
    rows = [('two\nlines, "quoted" | piped', 1, 2), ("plain", 3, 4)]
    items = spark.createDataFrame(rows, schemas.ITEMS_RAW)
    text.write_delimited(items, f"{scratch_dir}/comma", ",")
    text.convert_delimiter(spark, f"{scratch_dir}/comma", f"{scratch_dir}/pipe", ",", "|")
    read = text.read_delimited(spark, f"{scratch_dir}/pipe", schemas.ITEMS_RAW, "|", multi_line=True)
    assert sorted(map(tuple, read.collect())) == sorted(rows)


def test_summaries_of_no_rows_name_each_column(spark):
    none = spark.createDataFrame([], "a double, b double")
    for summary in (distributions.describe, distributions.describe_approx):
        rows = {r["column"]: r for r in summary(none, ["a", "b"]).collect()}
        assert {c: (r["count"], r["mean"], r["p50"]) for c, r in rows.items()} == {"a": (0, None, None), "b": (0, None, None)}


def test_cumulative_job_releases_what_it_keeps(spark, monkeypatch):
    def fail(*args):
        raise RuntimeError("disk full")

    monkeypatch.setattr(reports, "_write_all", fail)
    before = spark._jsc.getPersistentRDDs().size()
    with pytest.raises(RuntimeError):
        ft.cumulative_report(spark, sf_dir("0.001"))
    assert spark._jsc.getPersistentRDDs().size() == before
