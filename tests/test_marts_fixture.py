"""Marts over a small hand-made fact: a gap, rows either side of midnight,
a tie, a NULL measure and a second month.  Expected values are worked out
by hand from the mart definitions."""

from datetime import date, datetime

import pytest

from skyledger.operators import analytics
from skyledger.schemas import FACT_WEATHER_OBSERVATION


def _fact(spark):
    # (city, day of March 2026, hour, temperature); temp_min/max are one below/above.
    obs = [(1, 1, 6, 10.0), (1, 1, 23, 14.0), (1, 2, 0, 14.0), (1, 3, 6, 14.0), (1, 5, 6, 8.0),
           (1, 6, 6, 10.0), (1, 7, 6, 12.0), (1, 8, 6, 14.0), (1, 9, 6, 19.0), (1, 10, 6, None),
           (1, 11, 6, 7.0), (2, 1, 6, 20.0)]
    rows = []
    for i, (city, day, hour, t) in enumerate(obs):
        lo = None if t is None else t - 1
        hi = None if t is None else t + 1
        rows.append((f"o{i}", city, datetime(2026, 3, day, hour), t, t, lo, hi, 1000, 1000, 900,
                     50, 2.0, 180, 10000, 20))
    rows.append(("o_april", 1, datetime(2026, 4, 1, 6), 20.0, 20.0, 19.0, 21.0, 1000, 1000,
                 900, 50, 2.0, 180, 10000, 20))
    rows.append(("o_untimed", 2, None, 5.0, 5.0, 4.0, 6.0, 1000, 1000, 900, 50, 2.0, 180,
                 10000, 20))
    return spark.createDataFrame(rows, FACT_WEATHER_OBSERVATION)


EXPECTED = {
    # day: (avg, min, max, count, rolling, previous, trend)
    1: (12.0, 9.0, 15.0, 2, 12.0, None, None),
    2: (14.0, 13.0, 15.0, 1, 13.0, 12.0, "INCREASING"),
    3: (14.0, 13.0, 15.0, 1, 13.333333, 14.0, "STABLE"),
    5: (8.0, 7.0, 9.0, 1, 12.0, 14.0, "DECREASING"),
    6: (10.0, 9.0, 11.0, 1, 11.6, 8.0, "INCREASING"),
    7: (12.0, 11.0, 13.0, 1, 11.666667, 10.0, "INCREASING"),
    8: (14.0, 13.0, 15.0, 1, 12.0, 12.0, "INCREASING"),
    9: (19.0, 18.0, 20.0, 1, 13.0, 14.0, "INCREASING"),
    10: (None, None, None, 1, 12.833333, 19.0, "STABLE"),
    11: (7.0, 6.0, 8.0, 1, 11.666667, None, None),
}


def test_monthly_means_over_observations(spark):
    got = {(r["city_id"], r["month"]): (r["avg_temperature"], r["observation_count"])
           for r in analytics.monthly_temperature(_fact(spark)).collect()}
    assert got[(1, date(2026, 3, 1))] == (pytest.approx(12.2), 11)
    assert got[(1, date(2026, 4, 1))] == (20.0, 1)
    assert got[(2, date(2026, 3, 1))] == (20.0, 1)


def test_dense_rank_ties_share_a_rank(spark):
    df = spark.createDataFrame(
        [("m1", 1, 5.0), ("m1", 2, 7.0), ("m1", 3, 5.0), ("m1", 4, None), ("m2", 5, 1.0)],
        "month string, city_id long, avg_temperature double")
    from skyledger.operators.ranking import dense_rank_desc
    got = {r["city_id"]: r["rank"] for r in
           dense_rank_desc(df, "avg_temperature", ["month"]).collect()}
    assert got == {1: 2, 2: 1, 3: 2, 4: None, 5: 1}
