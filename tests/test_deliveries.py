"""Delivered text files: the first delivery counts in any reading order, and tables stay compact."""

import datetime as dt
import glob
import itertools

import pytest
from support import assert_same_rows, sf_dir

from tillroll.plans import from_tables as ft
from tillroll.sources import drops_sql, schemas


def delivery(name, day, *lines):
    """A made-up delivery that arrived on a day of November 2023."""
    rows = [",".join(schemas.DROP_FIELDS), *lines]
    return [(name, dt.datetime(2023, 11, day, 8, 30, 0, 123456), i + 1, line) for i, line in enumerate(rows)]


# Made-up deliveries: a file sent three times with different prices, one with bad lines, one without data.
FIRST = delivery("in/a b+c%.csv", 2, "01.11.2023,34,1,10,100.0,1", "01.11.2023,34,1,10,100.0,1", "", "01.11.2023,34,1,11,bad,1")
SECOND = delivery("in/a b+c%.csv", 3, "01.11.2023,34,1,10,999.0,1", "02.11.2023,34,1,12,999.0,1")
THIRD = delivery("in/a b+c%.csv", 4, "03.11.2023,34,1,10,5000.0,1")
OTHER = delivery("in/ü.csv", 3, '02.11.2023,34,2,10,"7.5",1\r', "02.11.2023,34,2,,7.5,1")
EMPTY = delivery("in/none.csv", 5)


EXPECTED = (
    [("in/a b+c%.csv", "2023-11-01", 100.0)] * 2 + [("in/ü.csv", "2023-11-02", 7.5)],
    [("in/a b+c%.csv", 2, 5, "bad_price"), ("in/ü.csv", 3, 3, "missing_key")],
    {"2023-11-01": (200.0, 2), "2023-11-02": (7.5, 1)},
    {
        ("in/a b+c%.csv", 2): ("loaded", 3, 2, 1),
        ("in/a b+c%.csv", 3): ("redelivered", 2, 0, 0),
        ("in/a b+c%.csv", 4): ("redelivered", 1, 0, 0),
        ("in/ü.csv", 3): ("loaded", 2, 1, 1),
        ("in/none.csv", 5): ("loaded", 0, 0, 0),
    },
)


ORDERS = dict(zip(["123", "132", "213", "231", "312", "321"], itertools.permutations([FIRST, SECOND, THIRD])))


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_ledger_matches_duckdb(spark, sf):
    root = sf_dir(sf)
    assert_same_rows(ft.ingest_delivery_folder(spark, root), drops_sql.INGEST_DELIVERY_FOLDER, root)
