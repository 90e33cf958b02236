"""Airport and aircraft dictionaries (dimension tables): lookups, latest versions and history.

Codes are matched exactly. Lookups use no broadcast hint: Spark broadcasts a dictionary based on
its size, and falls back to a shuffle if it exceeds the threshold.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.joins import union_all
from skytally.operators.keyed import last_per_key
from skytally.plans.keys import ROUTE_KEY
from skytally.sources.feeds import Dictionaries


def get_latest_versions(base: Dictionaries, changes: Dictionaries) -> Dictionaries:
    """Return one row per code: its latest change, or its base row with a null `changed_at`."""

    def select_latest(versions: DataFrame, code_column: str) -> DataFrame:
        return last_per_key(versions, [code_column], ["changed_at"])

    return _combine_versions(base, changes, select_latest)


def build_validity_periods(base: Dictionaries, changes: Dictionaries) -> Dictionaries:
    """Return each code's versions, valid from `changed_at` until `replaced_at`; null is unbounded."""

    def add_validity_period(versions: DataFrame, code_column: str) -> DataFrame:
        next_changed_at = F.lead("changed_at").over(
            Window.partitionBy(code_column).orderBy("changed_at")
        )
        return last_per_key(versions, [code_column, "changed_at"], []).withColumn(
            "replaced_at", next_changed_at
        )

    return _combine_versions(base, changes, add_validity_period)


def with_airport(
    df: DataFrame,
    airports: DataFrame,
    code_column: str,
    attributes: Mapping[str, str],
    as_of: str | None = None,
) -> DataFrame:
    """Add `attributes` (output name: dictionary column) of the airport in `code_column`.

    They are null for an unknown code. With `as_of`, this is a point-in-time join: `airports` comes
    from `build_validity_periods`, and each row gets the version valid at that column's timestamp.
    """
    return _join_dictionary(
        df, code_column, airports, "airport_code", attributes, as_of
    )


def with_aircraft(
    df: DataFrame, aircrafts: DataFrame, *attributes: str, as_of: str | None = None
) -> DataFrame:
    """Add aircraft attributes by `aircraft_code`, as `with_airport` does for airports."""
    column_mapping = {name: name for name in attributes}
    return _join_dictionary(
        df, "aircraft_code", aircrafts, "aircraft_code", column_mapping, as_of
    )


def with_cities(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `dep_city` and `arr_city`, defaulting to '' for an unknown airport."""
    routes = with_airport(routes, airports, "departure_airport", {"dep_city": "city"})
    routes = with_airport(routes, airports, "arrival_airport", {"arr_city": "city"})
    return routes.fillna("", ["dep_city", "arr_city"])


def filter_known_airports(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Keep rows whose departure and arrival airports are both in the dictionary."""
    for code_column in ROUTE_KEY:
        routes = routes.join(
            airports, F.col(code_column) == F.col("airport_code"), "left_semi"
        )
    return routes


def _combine_versions(
    base: Dictionaries,
    changes: Dictionaries,
    transform: Callable[[DataFrame, str], DataFrame],
) -> Dictionaries:
    return Dictionaries(
        transform(union_all([base.airports, changes.airports]), "airport_code"),
        transform(union_all([base.aircrafts, changes.aircrafts]), "aircraft_code"),
    )


def _join_dictionary(
    df: DataFrame,
    code_column: str,
    dictionary: DataFrame,
    dictionary_key: str,
    attributes: Mapping[str, str],
    as_of: str | None,
) -> DataFrame:
    temp_columns = {"_code": dictionary_key}
    join_condition = F.col(code_column) == F.col("_code")
    if as_of:
        temp_columns |= {"_from": "changed_at", "_until": "replaced_at"}
        join_condition &= F.col("_from").isNull() | (F.col("_from") <= F.col(as_of))
        join_condition &= F.col("_until").isNull() | (F.col(as_of) < F.col("_until"))
    columns = {**temp_columns, **attributes}
    lookup_df = dictionary.selectExpr(
        *(f"{source} AS {name}" for name, source in columns.items())
    )
    return df.join(lookup_df, join_condition, "left").drop(*temp_columns)
