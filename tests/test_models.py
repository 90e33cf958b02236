"""Test model accuracy on held-out flights and verify that planning jobs meet their constraints."""

import math
import random
from collections import Counter
from datetime import date
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from skytally.defaults import TRAINING_CUTOFF
from skytally.errors import ConvergenceError
from skytally.models import fleet, predictions
from skytally.models.learning import MAX_ITERATIONS_SETTING
from skytally.models.overbooking import compute_booking_limits
from skytally.models.segments import route_segments
from skytally.models.spill import estimate_spill_by_route, unconstrained_demand
from tests.datasets import (
    DAY,
    MINUTE,
    utc_time,
    boarding_pass,
    flight,
    messy_airline,
    status,
    ticket,
    write_sources,
)
from tests.support import collect_dicts, run_reference_sql, collect_tuples


def to_pandas(rows):
    return pd.DataFrame(collect_dicts(rows))


def compute_roc_auc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def flown(flights, delay_fn=lambda row: 0):
    """Build flight and status tables in which each flight departed `delay_fn(row)` minutes late."""
    statuses = [
        status(row, "Departed", "12-01", row[2] + delay_fn(row) * MINUTE)
        for row in flights
    ]
    return {"flights_raw": flights, "flight_statuses": statuses}


def test_no_show_model_meets_auc_and_calibration_targets(spark, sample_dir):
    scored_pdf = to_pandas(predictions.no_show_model(spark, sample_dir))
    flights_pdf = to_pandas(run_reference_sql("flight_outcomes", sample_dir))
    holdout_pdf = flights_pdf[
        flights_pdf.flown & (flights_pdf.departure_date >= TRAINING_CUTOFF)
    ]
    expected_pdf = to_pandas(run_reference_sql("ticket_legs", sample_dir)).merge(
        holdout_pdf[["flight_id"]]
    )
    merged_pdf = expected_pdf.merge(scored_pdf, how="outer", validate="one_to_one")
    assert len(merged_pdf) == len(scored_pdf) == len(expected_pdf)
    assert (merged_pdf.no_show != merged_pdf.boarded).all()
    assert compute_roc_auc(scored_pdf.no_show, scored_pdf.probability) >= 0.6
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.no_show.mean(), abs=0.02
    )


def test_late_departure_model_learns_hour_and_airport_effects(spark, tmp_path):
    rng = random.Random(0)
    routes = ("AAA-BBB", "BBB-CCC", "CCC-AAA")
    flights = [
        flight(
            flight_id,
            "FL",
            rng.choice(routes),
            utc_time("01-01") + flight_id * 131 * MINUTE,
        )
        for flight_id in range(3300)
    ]
    unseen_route_flight = flight(-1, "NEW", "YYY-ZZZ", "09-09", aircraft=None)

    def sample_delay(row):
        return 60 * (
            rng.random() < 0.1 + 0.3 * (row[2].hour >= 18) + 0.3 * (row[4] == "CCC")
        )

    source_dir = write_sources(
        tmp_path, flown([*flights, unseen_route_flight], sample_delay)
    )
    scored_pdf = to_pandas(predictions.late_departure_model(spark, source_dir))
    assert scored_pdf.probability.between(0, 1).all() and -1 in set(
        scored_pdf.flight_id
    )
    assert compute_roc_auc(scored_pdf.late, scored_pdf.probability) >= 0.7
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.late.mean(), abs=0.06
    )


def test_late_departure_model_meets_auc_and_calibration_targets_on_full_year(
    spark, sample_dir
):
    # The smaller sample has under a thousand training flights, too few to calibrate on.
    year_dir = str(Path(sample_dir).with_name("sf0.1"))
    scored_pdf = to_pandas(predictions.late_departure_model(spark, year_dir))
    assert scored_pdf.flight_id.is_unique and scored_pdf.probability.between(0, 1).all()
    assert compute_roc_auc(scored_pdf.late, scored_pdf.probability) >= 0.6
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.late.mean(), abs=0.06
    )


def test_fare_model_outperforms_median_baseline(spark, sample_dir):
    legs_pdf = (
        to_pandas(run_reference_sql("ticket_legs", sample_dir))
        .astype({"amount": float})
        .query("amount > 0")
    )
    scored_pdf = to_pandas(predictions.fare_model(spark, sample_dir)).astype(
        {"amount": float}
    )
    median_fare = legs_pdf.amount[legs_pdf.departure_date < TRAINING_CUTOFF].median()
    assert len(scored_pdf) == (legs_pdf.departure_date >= TRAINING_CUTOFF).sum()
    log_mae = (
        np.log(scored_pdf.expected_amount / scored_pdf.amount).abs().mean(skipna=False)
    )
    assert log_mae <= 0.5 * np.log(median_fare / scored_pdf.amount).abs().mean()


def test_demand_forecast_outperforms_mean_pickup_baseline(spark, sample_dir):
    legs_pdf = to_pandas(run_reference_sql("ticket_legs", sample_dir))
    flights_pdf = (
        to_pandas(run_reference_sql("flight_outcomes", sample_dir))
        .query("flown")
        .set_index("flight_id")
    )
    pickup = legs_pdf.query("lead_days < 14").groupby("flight_id").size()
    pickup = pickup.reindex(flights_pdf.index, fill_value=0)
    train_mask = flights_pdf.departure_date < TRAINING_CUTOFF
    scored_pdf = to_pandas(
        predictions.flight_demand_forecast(spark, sample_dir)
    ).set_index("flight_id")
    assert (scored_pdf.sold - scored_pdf.on_hand).to_dict() == pickup[
        ~train_mask
    ].to_dict()
    assert (scored_pdf.forecast >= scored_pdf.on_hand).all()
    baseline_mae = (pickup[train_mask].mean() - pickup[~train_mask]).abs().mean()
    assert (scored_pdf.forecast - scored_pdf.sold).abs().mean() <= 0.6 * baseline_mae


def test_holdout_passes_do_not_leak_into_no_show_model(spark, messy_dir, tmp_path):
    baseline_pdf = to_pandas(predictions.no_show_model(spark, messy_dir))
    tables = messy_airline()
    holdout_ids = set(baseline_pdf.flight_id)
    training_passes = [
        row for row in tables["boarding_passes"] if row[1] not in holdout_ids
    ]
    source_dir = write_sources(tmp_path, tables | {"boarding_passes": training_passes})
    ablated_pdf = to_pandas(predictions.no_show_model(spark, source_dir))
    merged_pdf = baseline_pdf.merge(ablated_pdf, on=["ticket_no", "flight_id"])
    assert len(merged_pdf) == len(baseline_pdf) and ablated_pdf.no_show.all()
    assert np.allclose(merged_pdf.probability_x, merged_pdf.probability_y, atol=1e-4)


@pytest.mark.parametrize("cutoff", [date(2016, 1, 1), date(2016, 9, 2)])
def test_models_handle_empty_or_constant_training_data(spark, tiny_dir, cutoff):
    scored_pdf = to_pandas(predictions.late_departure_model(spark, tiny_dir, cutoff))
    assert scored_pdf.probability.between(0, 1).all()
    assert (
        to_pandas(predictions.fare_model(spark, tiny_dir, cutoff)).expected_amount > 0
    ).all()


def test_routes_are_assigned_to_nearest_centroid(spark, sample_dir):
    routes_pdf = to_pandas(route_segments(spark, sample_dir))
    features = np.column_stack(
        [np.log(routes_pdf["yield"]), routes_pdf.load_factor, np.log(routes_pdf.ask)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(routes_pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[routes_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
        == routes_pdf.segment
    ).all()


def test_unconstrained_demand_recovers_censored_demand(spark, tmp_path):
    rng, booking_limit = random.Random(0), 43
    routes = [("AAA-BBB", 42), ("BBB-AAA", 15)] * 400
    demand_by_flight = {}
    for i, (route, median_demand) in enumerate(routes):
        row = flight(i, "FL", route, utc_time("01-01") + i * DAY / 3, "S40")
        demand_by_flight[row] = round(median_demand * rng.lognormvariate(0, 0.25))
    sold = {row: min(demand, booking_limit) for row, demand in demand_by_flight.items()}
    tables = flown(list(demand_by_flight)) | {
        "aircrafts": [("S40", "Forty seats", 5000, 40)],
        "ticket_flights": [
            ticket(ticket_no, row, 100)
            for row in sold
            for ticket_no in range(sold[row])
        ],
    }
    busy_route, quiet_route = collect_dicts(
        unconstrained_demand(spark, write_sources(tmp_path, tables))
    )
    expected_spill = sum(
        max(demand - booking_limit, 0) for demand in demand_by_flight.values()
    )
    assert busy_route["sold_out_flights"] == sum(
        demand >= booking_limit for demand in demand_by_flight.values()
    )
    assert busy_route["turned_away"] == pytest.approx(expected_spill, rel=0.2)
    assert float(busy_route["lost_revenue"]) == pytest.approx(
        100 * busy_route["turned_away"]
    )
    assert (
        quiet_route["turned_away"] == 0
        and quiet_route["seats_needed"] < 40 < busy_route["seats_needed"]
    )


def create_single_route_df(spark, **columns):
    route_columns = {
        "departure_airport": "AAA",
        "arrival_airport": "BBB",
        "aircraft_code": "S",
    }
    return spark.createDataFrame(pd.DataFrame(route_columns | columns))


def test_spill_estimate_is_accurate_when_nearly_all_flights_sell_out(spark):
    # Use evenly spaced quantiles: with only 600 uncensored flights, sampling error would be several percent.
    demand = np.exp(NormalDist(math.log(160), 0.25).quantiles(20_001)).round()
    sold = np.minimum(demand, 100)
    assert (sold == 100).mean() > 0.965
    (route,) = collect_dicts(
        estimate_spill_by_route(
            create_single_route_df(spark, capacity=100, sold=sold, avg_fare=1.0)
        )
    )
    assert route["turned_away"] == pytest.approx((demand - sold).sum(), rel=0.03)


@pytest.mark.parametrize(
    "boarded, risk", [(830, 0.05), (300, 0.5), (890, 0.01), (900, 0.05)]
)
def test_booking_limit_is_maximum_within_risk_threshold(spark, boarded, risk):
    flights_df = create_single_route_df(
        spark, capacity=[1, 12, 50, 180], sold=900, boarded=boarded
    )
    limits = collect_tuples(
        compute_booking_limits(flights_df, risk),
        "capacity",
        "show_rate",
        "booking_limit",
    )

    def compute_binomial_tail(seats, p, n):
        return sum(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(seats + 1, n + 1)
        )

    for *params, limit in limits:
        assert (
            compute_binomial_tail(*params, limit)
            <= risk
            < compute_binomial_tail(*params, limit + 1)
        )


@pytest.mark.parametrize("job", [predictions.late_departure_model, route_segments])
def test_fit_raises_convergence_error_at_iteration_limit(
    spark, settings, messy_dir, job
):
    settings({MAX_ITERATIONS_SETTING: 1})
    with pytest.raises(ConvergenceError):
        job(spark, messy_dir)


def test_single_small_aircraft_is_assigned_only_when_available_and_in_range(
    spark, tmp_path
):
    flights = [
        flight(1, "OWNS THE SMALL ONE", "CCC-BBB", "09-01 06:00", "S02"),
        flight(2, "AT THE SAME TIME", "AAA-BBB", "09-01 06:30"),
        flight(3, "LATER", "AAA-BBB", "09-01 12:00"),
        flight(4, "ITS RIVAL", "AAA-BBB", "09-01 12:00"),
        flight(5, "TOO FAR", "AAA-CCC", "09-02 12:00"),
    ]
    tables = flown(flights) | {
        "ticket_flights": [
            ticket(ticket_no, row, 50_000) for row in flights for ticket_no in (1, 2)
        ],
        "boarding_passes": [
            boarding_pass(ticket_no, row) for row in flights for ticket_no in (1, 2)
        ],
    }
    plan_df = fleet.fleet_reassignment(spark, write_sources(tmp_path, tables))
    aircraft_by_flight = dict(collect_tuples(plan_df, "flight_id", "new_aircraft_code"))
    assert aircraft_by_flight == {1: "S02", 2: "S10", 3: "S02", 4: "S10", 5: "S10"}


def test_fleet_reassignment_satisfies_all_constraints(spark, sample_dir):
    plan_pdf = to_pandas(fleet.fleet_reassignment(spark, sample_dir))
    ranges = (
        pd.read_parquet(f"{sample_dir}/aircrafts.parquet")
        .set_index("aircraft_code")
        .range_km
    )
    changed_pdf = plan_pdf[plan_pdf.aircraft_code != plan_pdf.new_aircraft_code]
    assert len(changed_pdf) > 10 and changed_pdf.demand_issue.all()
    assert (
        (changed_pdf.sold <= changed_pdf.new_capacity)
        & (changed_pdf.new_capacity < changed_pdf.capacity)
    ).all()
    assert (changed_pdf.distance_km <= changed_pdf.new_aircraft_code.map(ranges)).all()
    assert (changed_pdf.route_rask_after >= changed_pdf.route_rask_before).all()

    available_at = (
        plan_pdf[["scheduled_departure", "scheduled_arrival"]].max(axis=1)
        + fleet.TURNAROUND
    )

    def count_aircraft_in_use(model_column):
        return Counter(
            (model, slot)
            for model, start, end in zip(
                plan_pdf[model_column], plan_pdf.scheduled_departure, available_at
            )
            for slot in pd.date_range(start.floor(fleet.SLOT), end, freq=fleet.SLOT)
        )

    fleet_sizes = (
        pd.Series(count_aircraft_in_use("aircraft_code")).groupby(level=0).max()
    )
    assert all(
        count <= fleet_sizes[model]
        for (model, _), count in count_aircraft_in_use("new_aircraft_code").items()
    )
