"""Text round trips, the warehouse, drop ingestion and the report jobs."""

import datetime as dt
import os

import pytest
from support import assert_same_rows, sf_dir

from tillroll.operators import facts_sql
from tillroll.plans import from_tables as ft
from tillroll.plans import reports_sql, warehouse_sql
from tillroll.sources import drops_sql, schemas, text, text_sql

CASES = [
    ("duplicate_sales_rows", facts_sql.DUPLICATE_SALES_ROWS),
    ("validate_sales_rows", facts_sql.VALIDATE_SALES_ROWS),
    ("read_raw_sales", drops_sql.READ_RAW_SALES),
    ("read_raw_items", text_sql.READ_RAW_ITEMS),
    ("read_raw_categories", text_sql.READ_RAW_CATEGORIES),
    ("read_raw_shops", text_sql.READ_RAW_SHOPS),
    ("convert_delimiter", text_sql.CONVERT_DELIMITER),
    ("split_by_block", text_sql.SPLIT_BY_BLOCK),
    ("write_report_csv", text_sql.WRITE_REPORT_CSV),
    ("warehouse_load_sales", warehouse_sql.WAREHOUSE_LOAD_SALES),
    ("warehouse_load_items", warehouse_sql.WAREHOUSE_LOAD_ITEMS),
    ("write_items_table", warehouse_sql.WRITE_ITEMS_TABLE),
    ("write_sales_table", warehouse_sql.WRITE_SALES_TABLE),
    ("register_tables", warehouse_sql.REGISTER_TABLES),
    ("ingest_sales_drops", drops_sql.INGEST_SALES_DROPS),
    ("stream_ingest_drops", drops_sql.STREAM_INGEST_DROPS),
    ("stream_daily_revenue", drops_sql.STREAM_DAILY_REVENUE),
    ("stream_daily_category_report", drops_sql.STREAM_DAILY_CATEGORY_REPORT),
    ("reload_months", warehouse_sql.RELOAD_MONTHS),
    ("daily_report", reports_sql.DAILY_REPORT),
    ("cumulative_report", reports_sql.CUMULATIVE_REPORT),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf, name, statement):
    root = sf_dir(sf)
    assert_same_rows(getattr(ft, name)(spark, root), statement, root)


def test_text_round_trip_keeps_every_value(spark, scratch_dir):
    # Made-up names with the characters that break naive delimited text.
    rows = [
        ('Console "Pro", 1 TB', 1, 10),
        ("Cable | 2 m", 2, None),
        ("  Padded  name ", 3, 20),
        (None, 4, 20),
        ("Настольная игра №1", 5, 30),
        ("", 6, 30),
    ]
    df = spark.createDataFrame(rows, schemas.ITEMS_RAW)
    for sep in ("|", ","):
        path = os.path.join(scratch_dir, f"items{ord(sep)}")
        text.write_delimited(df, path, sep)
        back = text.read_delimited(spark, path, schemas.ITEMS_RAW, sep).collect()
        assert sorted(back, key=lambda r: r.item_id) == sorted(df.collect(), key=lambda r: r.item_id)


def _lines(spark, rows):
    return spark.createDataFrame(rows, schemas.DROP_LINES)


def _drop(name, when, lines):
    header = ",".join(schemas.DROP_FIELDS)
    return [(name, when, i + 1, line) for i, line in enumerate([header] + lines)]


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, parts):
    root = sf_dir("0.01")
    raw = ft.tables.shop_sales(spark, root).repartition(parts)
    from tillroll.operators import classification, facts

    rows = facts.raw_measures(raw)
    got = classification.class_matrix(classification.classified_items(rows)).collect()
    assert got == ft.abc_xyz_matrix(spark, root).collect()


def test_daily_job_fails_when_a_step_fails(spark, scratch_dir):
    from tillroll.plans import reports

    root = sf_dir("0.001")
    with pytest.raises(Exception):
        reports.run_daily_report(
            spark,
            ft.tables.shop_sales(spark, root),
            os.path.join(scratch_dir, "no-such-landing"),
            ft.known_items(spark, root),
            os.path.join(scratch_dir, "warehouse"),
            os.path.join(scratch_dir, "reports"),
            dt.date(2023, 11, 30),
        ).collect()
    assert not os.path.exists(os.path.join(scratch_dir, "reports"))


def test_cumulative_rerun_replaces_reports(spark, scratch_dir):
    from tillroll.operators import facts
    from tillroll.plans import reports

    root = sf_dir("0.001")
    rows = facts.raw_measures(ft.tables.shop_sales(spark, root))
    out = os.path.join(scratch_dir, "reports")
    first = sorted(reports.run_cumulative_report(spark, rows, ft.known_items(spark, root), out).collect())
    second = sorted(reports.run_cumulative_report(spark, rows, ft.known_items(spark, root), out).collect())
    assert first == second and len(first) == 22
    assert sorted(os.listdir(out)) == sorted(r.report for r in first)


def test_sales_files_read_back_as_raw_rows(spark, scratch_dir):
    from tillroll.operators import facts

    root = sf_dir("0.001")
    raw = ft.tables.shop_sales(spark, root)
    path = os.path.join(scratch_dir, "monthly")
    text.write_delimited(raw.select(*text.SALES_FILE_COLUMNS), path, ",")
    back = text.read_sales_files(spark, path)
    assert back.columns == raw.columns
    cols = [c for c in facts.normalize_sales(raw).columns]
    expected = sorted(facts.normalize_sales(raw).collect(), key=str)
    got = sorted(facts.normalize_sales(back).select(*cols).collect(), key=str)
    assert got == expected
    assert back.filter("source_file IS NULL").count() == 0
