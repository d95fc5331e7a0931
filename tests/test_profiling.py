"""The table profile against plain Python over the same rows."""

import datetime as dt
import re

import pytest

from tallyhouse import jobs
from tallyhouse.plans.profiling import profile_tables

from .conftest import duck, folder

SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]*"


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_profile_matches_plain_counts(spark, source):
    con = duck(folder(source))
    got = {(r.table_name, r.column_name): r for r in jobs.raw_table_profile(spark, folder(source)).collect()}
    seen = set()
    for table in {t for t, _ in got}:
        result = con.execute(f"SELECT * FROM {table}")
        names = [d[0] for d in result.description]
        for name, values in zip(names, zip(*result.fetchall())):
            r, filled = got[table, name], [v for v in values if v is not None]
            seen.add((table, name))
            assert (r.row_count, r.null_count, r.distinct_count) == (len(values), len(values) - len(filled), len(set(filled)))
            if isinstance(filled[0], str):
                assert r.blank_count == sum(bool(re.fullmatch(SPACE, v)) for v in filled)
                assert (r.least_value, r.greatest_value) == (min(filled), max(filled))
            else:
                assert r.blank_count is None
                least = str(min(filled))
                assert r.least_value == (least.lower() if isinstance(filled[0], bool) else least.rstrip("0") if "." in least[10:] else least)
    assert seen == set(got) and len({t for t, _ in got}) == 8


def test_odd_values(spark):
    day = dt.datetime(2026, 1, 1)
    full = spark.createDataFrame([("", 0.0, 10, None, day), ("\u3000\n", -0.0, 9, None, day), ("é", None, -1, None, None), ("z", 2.5, 9, None, None)],
                                 "`a b` string, x double, n int, nothing string, at timestamp_ntz")
    got = {(r.table_name, r.column_name): tuple(r)[3:] for r in profile_tables({"full": full, "none": full.limit(0)}).collect()}
    assert got["full", "a b"] == (4, 0, 2, 4, "", "\u3000\n")
    assert got["full", "x"][:4] == (4, 1, None, 2)
    assert got["full", "n"] == (4, 0, None, 3, "-1", "10")
    assert got["full", "nothing"] == (4, 4, 0, 0, None, None)
    assert got["none", "a b"] == (0, 0, 0, 0, None, None) and got["none", "at"] == (0, 0, None, 0, None, None)
