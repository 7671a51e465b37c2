"""Class boundaries, ties, returns and calendar rules on a small hand-made data set.

All rows here are made up for the tests: revenue totals exactly 1,000 so
items land on the class boundaries.
"""

import datetime as dt

import pytest

from tillroll.functions import measures
from tillroll.operators import classification as cls
from tillroll.operators import daily, facts, pricing, timeseries
from tillroll.sources import schemas

RAW = [
    ("31.12.2013", 11, 1, 1, 35.0, "9"),
    ("01.01.2014", 12, 1, 1, 35.0, "7"),
    ("01.01.2014", 12, 2, 1, 35.0, "4"),
    ("06.01.2013", 0, 1, 2, 20.0, "3"),
    ("31.12.2013", 11, 1, 2, 20.0, "5"),
    ("01.01.2014", 12, 1, 3, 9.0, "4"),
    ("15.06.2015", 29, 1, 3, 9.0, "6"),
    ("30.12.2013", 11, 2, 4, 30.0, "1.0"),
    ("01.01.2013", 0, 2, 5, 5.0, "1"),
    ("20.01.2014", 12, 2, 5, 5.0, "5"),
    ("31.12.2013", 11, 1, 6, 50.0, "1"),
    ("01.01.2014", 12, 1, 6, 50.0, "-1"),
    ("10.03.2014", 14, 1, 7, 5.0, "1"),
    ("10.04.2014", 15, 1, 7, 5.0, "-3"),
]
ITEMS = [
    ('Console "Pro", 1 TB', 1, 10),
    ("Настольная игра", 2, 20),
    ("Cable | 2 m", 3, 10),
    ("  Padded  name ", 4, 20),
    ("Sticker", 5, 20),
    ("Headset", 6, 10),
    ("Stray", 8, 99),
]
CATEGORIES = [("Hardware", 10), ("Gifts, games", 20)]


@pytest.fixture(scope="module")
def tables(spark):
    loaded = dt.datetime(2016, 1, 1)
    raw = spark.createDataFrame([r + ("sales_x.csv", loaded) for r in RAW], schemas.RAW_SALES)
    items = spark.createDataFrame(ITEMS, schemas.ITEMS_RAW)
    cats = spark.createDataFrame(CATEGORIES, schemas.CATEGORIES_RAW)
    f = facts.normalize_sales(raw)
    return {
        "facts": f,
        "rows": measures.fact_measures(f),
        "known": facts.build_item_dimension(items, cats),
    }


def test_classes_on_the_boundaries(tables):
    classes = cls.classified_items(tables["rows"]).select(*cls.class_columns()).collect()
    got = {r.item_id: (r.sales, r.ABC + r.XYZ) for r in classes}
    assert got == {
        1: (700.0, "AX"),
        2: (160.0, "BZ"),
        3: (90.0, "CY"),
        4: (30.0, "CX"),
        5: (30.0, "CX"),
        6: (0.0, "CZ"),
        7: (-10.0, "CX"),
    }
    by_id = {r.item_id: r for r in classes}
    assert by_id[4].cumulative_prop_sold == by_id[5].cumulative_prop_sold == pytest.approx(1.01)
    assert by_id[6].var_coef is None
    assert by_id[7].var_coef == pytest.approx(-2.0)


def test_item_dimension_drops_unknown_categories(tables):
    rows = tables["known"].collect()
    assert sorted(r.item_id for r in rows) == [1, 2, 3, 4, 5, 6]
    assert {r.item_id: r.item_name for r in rows}[4] == "  Padded  name "


def test_daily_category_and_movers(tables):
    day = dt.date(2014, 1, 1)
    (row,) = daily.by_category(tables["rows"], tables["known"], day).collect()
    assert (row.item_category_id, row.sales, row.items_sold) == (10, 371.0, 14)
    movers = daily.top_movers(tables["rows"], tables["known"], day).collect()
    assert [(r.item_id, r.daily_difference) for r in movers] == [(3, 4), (1, 2), (6, -2)]
    stopped = daily.top_movers(tables["rows"], tables["known"], day, include_stopped=True).collect()
    assert [(r.item_id, r.daily_difference) for r in stopped][0] == (2, -5)


def test_a_day_without_sales_gives_no_rows(tables):
    assert daily.by_category(tables["rows"], tables["known"], dt.date(2014, 2, 2)).count() == 0


def test_category_means_are_per_fact_row(tables):
    stats = {r.item_category_id: r for r in pricing.category_stats(tables["rows"], tables["known"]).collect()}
    assert stats[10].avg_item_price == pytest.approx(223 / 7) and stats[10].items_sold == 30
    assert stats[20].avg_item_price == pytest.approx(16.0) and stats[20].items_sold == 15


def test_weekly_timeline_years(tables):
    calendar = {r["year-week"]: r.sales_per_week for r in timeseries.timeline_weekly(tables["rows"]).collect()}
    assert calendar["2013-1"] == 560.0
    iso = {r["year-week"]: r.sales_per_week for r in timeseries.timeline_weekly(tables["rows"], iso_year=True).collect()}
    assert iso["2013-1"] == 65.0 and iso["2014-1"] == 866.0


def test_day_of_week_starts_on_sunday_and_skips_the_last_year(tables):
    rows = timeseries.seasonal_profile(tables["rows"], "day_of_week").collect()
    assert [(r.day_of_week, r.sales) for r in rows] == [(1, 60.0), (2, 60.0), (3, 470.0), (4, 371.0), (5, -15.0)]


def test_dates_units_and_prices_parse_strictly(spark):
    # Made-up raw values in the odd forms the source files contain.
    rows = [
        ("31.02.2014", "1"),
        ("3.1.2021", " 2"),
        (" 03.01.2021", "2 "),
        ("2021-01-03", "n/a"),
        ("03.01.2021", "1.5"),
        ("03.01.2021", "99999999999"),
        ("03.01.2021", ""),
        ("03.01.2021", "-3.0"),
    ]
    raw = spark.createDataFrame(
        [(d, 0, 1, 1, 1.005, u, "f", dt.datetime(2021, 2, 1)) for d, u in rows], schemas.RAW_SALES
    )
    got = [(r.record_date, r.item_count_day) for r in facts.normalize_sales(raw).collect()]
    day = dt.date(2021, 1, 3)
    assert got == [(None, 1), (None, 2), (None, 2), (None, None), (day, None), (day, None), (day, None), (day, -3)]


def test_empty_input_gives_empty_reports(spark):
    raw = spark.createDataFrame([], schemas.RAW_SALES)
    rows = measures.fact_measures(facts.normalize_sales(raw))
    assert cls.class_matrix(cls.classified_items(rows)).count() == 0
    assert timeseries.timeline_daily(rows).count() == 0
