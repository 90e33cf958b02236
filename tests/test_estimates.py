"""Sketches and samples stay within their error bounds."""

import math

import pandas as pd
import pytest

from skytally.reports import estimates
from skytally.warehouse.layout import Warehouse
from tests.support import collect_dicts, run_reference_sql, collect_tuples


def with_route_and_month(rows):
    pdf = pd.DataFrame(rows)
    return pdf.assign(
        route=pdf.departure_airport + " - " + pdf.arrival_airport,
        month=[day.year * 100 + day.month for day in pdf.departure_date],
    )


def test_traveller_estimates(spark, sample_dir):
    boardings_pdf = with_route_and_month(
        run_reference_sql("boardings_wide", sample_dir)
    ).query("month != 197001")
    monthly_pdf = pd.concat([boardings_pdf, boardings_pdf.assign(route="ALL")])
    groups = pd.concat([monthly_pdf, monthly_pdf.assign(month=0)]).groupby(
        ["route", "month"]
    )
    exact_counts = groups.ticket_no.nunique().to_dict()
    actual = collect_tuples(estimates.approx_route_travellers(spark, sample_dir))
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        exact_counts, rel=0.03, abs=1
    )


def test_fare_quantiles(spark, sample_dir):
    tickets_pdf = with_route_and_month(run_reference_sql("tickets_wide", sample_dir))
    tickets_pdf = tickets_pdf.query("month != 197001 and amount > 0")
    fares_by_route = dict(
        list(
            pd.concat([tickets_pdf, tickets_pdf.assign(route="ALL")])
            .groupby("route")
            .amount
        )
    )
    actual = collect_dicts(estimates.approx_fare_quantiles(spark, sample_dir))
    assert {row["route"] for row in actual} == set(fares_by_route)
    for row in actual:
        amounts = fares_by_route[row["route"]]
        assert row["ticket_rows"] == len(amounts)
        for percentile in estimates.FARE_PERCENTILES:
            value = row[f"p{percentile}"]
            quantile = percentile / 100
            assert (amounts == value).any()
            assert (amounts < value).sum() <= (quantile + 0.005) * len(amounts) + 1
            assert (amounts <= value).sum() >= (quantile - 0.005) * len(amounts) - 1


def test_revenue_is_estimated_from_stored_sample(spark, sample_dir, warehouse_dir):
    actual = collect_dicts(
        estimates.sampled_revenue_estimate(spark, sample_dir, warehouse_dir)
    )
    sample_df = Warehouse(spark, warehouse_dir).table(estimates.TICKET_SAMPLE).read()
    sample_pdf = with_route_and_month(collect_dicts(sample_df))
    tickets_pdf = with_route_and_month(run_reference_sql("tickets_wide", sample_dir))
    assert {row["departure_month"] for row in actual} == set(tickets_pdf.month)
    for row in actual:
        amounts = tickets_pdf.amount[tickets_pdf.month == row["departure_month"]]
        sampled_amounts = sample_pdf.amount[sample_pdf.month == row["departure_month"]]
        assert (row["ticket_rows"], row["sample_rows"]) == (
            len(amounts),
            len(sampled_amounts),
        )
        assert (
            abs(len(sampled_amounts) - len(amounts) / 20)
            <= 6 * math.sqrt(0.0475 * len(amounts)) + 2
        )
        assert row["estimated_revenue"] == 20 * sampled_amounts.sum()
        assert row["standard_error"] == pytest.approx(
            math.sqrt(380 * (sampled_amounts**2).sum())
        )
        assert abs(20 * sampled_amounts.sum() - amounts.sum()) <= 7 * math.sqrt(
            19 * (amounts**2).sum()
        )
