"""Registry of CLI jobs. Each takes a SparkSession as its first argument and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from skytally.models import elasticity, fleet, overbooking, predictions, segments, spill
from skytally.network import delays, groups, hubs, paths, ranking
from skytally.quality import exports, flights, gate, keys, lateness, profile, revenue
from skytally.reports import (
    estimates,
    itineraries,
    movements,
    operations,
    routes,
    sales,
    search,
    served,
    trends,
)
from skytally.streaming import boarding, live, pipeline, statuses, tickets
from skytally.warehouse import (
    colocation,
    deliveries,
    deltas,
    housekeeping,
    maintenance,
    refresh,
    repair,
    rollback,
    status_merge,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        refresh.warehouse_full_refresh,
        refresh.flights_enriched,
        refresh.current_statuses,
        refresh.tickets_wide,
        refresh.boardings_wide,
        refresh.monthly_wide_layout,
        refresh.flight_metrics,
        refresh.aircraft_daily_rollup,
        refresh.dictionary_refresh,
        refresh.trial_load,
        deliveries.load_delivery,
        deliveries.incremental_batch_load,
        deliveries.delivery_to_reports,
        gate.quality_gated_load,
        status_merge.status_delivery_merge,
        deltas.capacity_deltas,
        deltas.revenue_deltas,
        deltas.traffic_deltas,
        maintenance.mart_compaction,
        maintenance.month_restatement,
        housekeeping.warehouse_housekeeping,
        repair.late_flight_repair,
        repair.late_ticket_repair,
        rollback.load_rollback,
        colocation.colocated_ticket_pass_match,
        routes.route_performance,
        routes.route_punctuality,
        routes.route_cancellations,
        routes.route_scorecard,
        served.served_performance,
        served.served_punctuality,
        served.served_scorecard,
        served.served_aircraft_revenue,
        served.served_route_months,
        trends.route_monthly_trend,
        trends.route_rolling_kpis,
        trends.network_kpi_cube,
        trends.worst_routes_per_airport,
        trends.city_pair_markets,
        operations.flight_outcomes,
        operations.status_history,
        operations.punctuality_by_local_hour,
        operations.route_delay_percentiles,
        operations.disruption_streaks,
        movements.airport_daily_traffic,
        movements.fleet_utilisation,
        itineraries.ticket_legs,
        itineraries.missed_connections,
        itineraries.origin_destination_flows,
        sales.flight_economics,
        sales.fare_class_mix,
        sales.booking_curve,
        estimates.approx_route_travellers,
        estimates.approx_fare_quantiles,
        estimates.sampled_revenue_estimate,
        search.flight_search,
        profile.source_profile,
        profile.flight_source_check,
        profile.heavy_flight_numbers,
        flights.flight_validation,
        keys.parent_link_audit,
        keys.repeated_key_audit,
        keys.seat_conflicts,
        revenue.revenue_reconciliation,
        revenue.fare_outliers,
        lateness.late_data_impact,
        lateness.feed_settling_times,
        exports.ticket_export_ingest,
        live.stream_live_warehouse,
        pipeline.stream_flights_enriched,
        pipeline.stream_flights_changing_dictionaries,
        pipeline.stream_tickets_wide,
        pipeline.stream_boardings_wide,
        pipeline.stream_flight_metrics,
        pipeline.stream_aircraft_rollup,
        pipeline.stream_route_dashboard,
        statuses.stream_status_upsert,
        statuses.stream_airport_punctuality,
        tickets.stream_sales_windows,
        tickets.stream_ticket_dedup,
        tickets.stream_oversale_alerts,
        boarding.stream_ticket_pass_match,
        boarding.stream_boarding_sessions,
        hubs.hub_connectivity,
        ranking.airport_pagerank,
        paths.network_shortest_paths,
        paths.earliest_arrivals,
        groups.connected_flight_groups,
        delays.delay_propagation,
        predictions.no_show_model,
        predictions.late_departure_model,
        predictions.fare_model,
        predictions.flight_demand_forecast,
        segments.route_segments,
        elasticity.route_price_elasticity,
        overbooking.overbooking_limits,
        spill.unconstrained_demand,
        fleet.fleet_reassignment,
    )
}
