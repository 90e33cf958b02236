"""Column expressions."""

from datetime import date
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from skytally.errors import InvalidArgumentError
from skytally.functions import normal
from skytally.functions.dates import DateWindow, minutes_between, utc_day, zone_or_utc
from skytally.functions.geodesy import with_distance_km
from skytally.functions.kpis import KpiTargets, round_for_display, performance_class
from tests.datasets import utc_time
from tests.support import collect_tuples


def evaluate(spark, schema, inputs, expression):
    return [
        value
        for (value,) in collect_tuples(
            spark.createDataFrame(inputs, schema).select(expression)
        )
    ]


def test_distances_match_vincenty_formula(spark):
    expected_km = {
        (0.0, 0.0, 1.0, 0.0): 111.319491,
        (0.0, 0.0, 0.0, 1.0): 110.574389,
        (179.5, 0.0, -179.5, 0.0): 111.319491,
        (37.5, 56.0, 30.25, 59.75): 598.972783,
        (30.25, 59.75, 37.5, 56.0): 598.972783,
        (10.0, 0.0, 10.0, 0.0): 0.0,
        (0.0, 90.0, 0.0, -90.0): 20003.931459,
    }
    points_df = spark.createDataFrame(
        list(expected_km), "a float, b float, c float, d float"
    )
    actual = collect_tuples(
        with_distance_km(points_df, ("a", "b"), ("c", "d")), "distance_km"
    )
    assert [km for (km,) in actual] == pytest.approx(
        list(expected_km.values()), rel=1e-5
    )


def test_delays_count_minute_boundaries(spark):
    intervals = [
        ("10:00:50", "10:16:10"),
        ("10:00:00", "10:15:59"),
        ("10:00:10", "09:59:50"),
    ]
    rows = [
        (utc_time(f"09-01 {start}"), utc_time(f"09-01 {end}"))
        for start, end in intervals
    ]
    actual = evaluate(
        spark, "a timestamp, b timestamp", rows, minutes_between("a", "b")
    )
    assert actual == [16, 15, -1]


def test_utc_day_handles_pre_epoch_timestamps(spark):
    days = evaluate(
        spark, "s long", [(-1,), (0,), (86_399,)], utc_day(F.timestamp_seconds("s"))
    )
    assert days == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_time_zone_falls_back_to_utc_unless_exact_iana_name(spark):
    names = [
        "Asia/Dubai",
        "asia/dubai",
        "Asia/Dubai ",
        "+04:00",
        "PST",
        "Factory",
        "",
        None,
    ]
    zones = evaluate(
        spark, "z string", [(name,) for name in names], zone_or_utc(F.col("z"))
    )
    assert zones == ["Asia/Dubai"] + ["UTC"] * 7


def test_performance_classes_at_thresholds(spark):
    expected_classes = {
        (770.0, 70.0, 100.0): "Healthy",
        (770.0, 69.99999999999, 100.0): "Healthy",
        (770.0, 69.99995, 100.0): "Demand Issue",
        (700.0, 69.99995, 100.0): "Pricing Issue",
        (700.0, 69.999, 100.0): "Poor",
        (700.0, 0.0, 100.0): "Demand Issue",
        (770.0, 70.0, 0.0): "Healthy",
        (700.0, 0.0, 0.0): "Poor",
    }
    label_col = performance_class(KpiTargets(), load_tolerance=1e-6)
    actual = evaluate(
        spark,
        "revenue double, rpk double, ask double",
        list(expected_classes),
        label_col,
    )
    assert actual == list(expected_classes.values())


def test_display_rounds_half_to_even_despite_float_error(spark):
    values = [(0.125,), (0.135,), (0.12500000000001,), (0.1251,)]
    rounded = evaluate(spark, "x double", values, round_for_display(F.col("x"), 2))
    assert rounded == [0.12, 0.14, 0.12, 0.13]


def test_normal_tail(spark):
    points = [-4.0, -1.0, 0.0, 0.5, 3.0]
    reference = NormalDist()
    rows = [(point,) for point in points]
    z = F.col("z")
    tails = [1 - reference.cdf(point) for point in points]
    means = [reference.pdf(point) / tail for point, tail in zip(points, tails)]
    assert evaluate(spark, "z double", rows, normal.upper_tail(z)) == pytest.approx(
        tails, abs=1e-7
    )
    assert evaluate(
        spark, "z double", rows, normal.upper_tail_mean(z)
    ) == pytest.approx(means, rel=1e-4)


def test_date_windows():
    assert DateWindow.of_month(201512) == DateWindow(
        date(2015, 12, 1), date(2016, 1, 1)
    )
    assert DateWindow(date(2015, 11, 30), date(2016, 2, 1)).months == [
        201511,
        201512,
        201601,
    ]
    with pytest.raises(InvalidArgumentError):
        DateWindow(date(2016, 1, 1), date(2016, 1, 1))
