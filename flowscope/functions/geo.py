"""Great-circle distance as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance between two points given in degrees.

    The inner term is clamped to 1 so rounding cannot push ``asin`` to NaN;
    a NULL coordinate keeps the result NULL.
    """
    cols = [F.col(x) if isinstance(x, str) else x for x in (lat1, lon1, lat2, lon2)]
    p1, l1, p2, l2 = [F.radians(x) for x in cols]
    a = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2))
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def register_distance(spark: SparkSession, name: str = "distance_km") -> None:
    """Make :func:`haversine_km` callable in SQL as ``name(lat1, lon1, lat2, lon2)`` for this session.

    The SQL text is the function's own definition; Spark inlines it into the
    query, so nothing leaves generated code.
    """
    inner = ("pow(sin((radians(lat2) - radians(lat1)) / 2), 2) + cos(radians(lat1)) * cos(radians(lat2))"
             " * pow(sin((radians(lon2) - radians(lon1)) / 2), 2)")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) "
              f"RETURNS DOUBLE RETURN CASE WHEN {inner} IS NOT NULL "
              f"THEN {2.0 * EARTH_RADIUS_KM}D * asin(sqrt(least({inner}, 1D))) END")
