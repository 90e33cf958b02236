"""Distance on the WGS-84 ellipsoid by Lambert's formula for long lines (W. D. Lambert, 1942)."""

from pyspark.sql import DataFrame

# WGS-84 ellipsoid parameters.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

# (longitude, latitude) column names; the values are in degrees.
Point = tuple[str, str]


def with_distance_km(df: DataFrame, start: Point, end: Point) -> DataFrame:
    """Add a `distance_km` column with the geodesic distance between two points.

    Repeated terms are computed as temporary columns: the reduced latitudes b1 and b2, the
    haversine h and the central angle s. A correction term is omitted when its denominator is 0,
    which happens for identical or antipodal points.
    """
    lon1, lat1, lon2, lat2 = (f"radians(double({column}))" for column in (*start, *end))
    f = f"{FLATTENING!r}D"
    p, q = "((_b1 + _b2) / 2)", "((_b2 - _b1) / 2)"
    haversine = (
        f"pow(sin({q}), 2) + cos(_b1) * cos(_b2) * pow(sin(({lon2} - {lon1}) / 2), 2)"
    )
    x = f"if(_h = 1, 0, (_s - sin(_s)) * pow(sin({p}) * cos({q}), 2) / (1 - _h))"
    y = f"if(_h = 0, 0, (_s + sin(_s)) * pow(cos({p}) * sin({q}), 2) / _h)"
    distance = f"{EQUATORIAL_RADIUS_KM!r}D * (_s - {f} / 2 * ({x} + {y}))"
    return (
        df.selectExpr(
            "*",
            f"atan((1 - {f}) * tan({lat1})) AS _b1",
            f"atan((1 - {f}) * tan({lat2})) AS _b2",
        )
        .selectExpr("*", f"least(greatest({haversine}, 0), 1) AS _h")
        .selectExpr("*", "2 * asin(sqrt(_h)) AS _s")
        .selectExpr("* EXCEPT (_b1, _b2, _h, _s)", f"{distance} AS distance_km")
    )
