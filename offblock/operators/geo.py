"""Point-in-polygon lookup as an equi-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    when,
)

from offblock.functions.numbers import is_finite, plain_decimal

BANDS_PER_DEGREE = 4


def lookup_timezones(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Look up the ``timezone`` of each distinct pair of ``longitude`` and ``latitude`` strings.

    Uses ray casting: a zone contains a point if a ray due east crosses an odd number of its edges.
    This treats inner rings as holes and assigns a point on a shared border to exactly one zone.
    Points are joined only to edges in the same latitude band. If zones overlap, the name that sorts
    first is used; unparseable positions and those outside every zone get null.
    """
    x, y = col("x"), col("y")
    south, north = col("south"), col("north")
    points = (
        positions.select("longitude", "latitude")
        .distinct()
        .withColumns(
            {"x": plain_decimal(col("longitude")), "y": plain_decimal(col("latitude"))}
        )
    )
    edge_x = south.lon + (y - south.lat) * (north.lon - south.lon) / (
        north.lat - south.lat
    )
    crosses_edge = (
        (_latitude_band(y) == col("band"))
        & (south.lat <= y)
        & (y < north.lat)
        & (x < edge_x)
    )
    return (
        points.join(_edges_by_band(zones), crosses_edge, "left")
        .groupBy("longitude", "latitude", "zone")
        .agg(count("*").alias("crossings"))
        .groupBy("longitude", "latitude")
        .agg(F.min(when(col("crossings") % 2 == 1, col("zone"))).alias("timezone"))
    )


def _edges_by_band(zones: DataFrame) -> DataFrame:
    """Return each non-horizontal edge once per latitude band it touches.

    Edges are oriented south to north, so two zones get identical floating-point results on a shared edge.
    """
    vertices = F.filter(
        "ring", lambda vertex: is_finite(vertex.lon) & is_finite(vertex.lat)
    )
    next_vertices = concat(F.slice("start", 2, size("start")), F.slice("start", 1, 1))
    start, end = col("start"), col("end")
    is_northward = start.lat < end.lat
    bands = sequence(_latitude_band(col("south.lat")), _latitude_band(col("north.lat")))
    return (
        zones.select("zone", vertices.alias("start"))
        .select("zone", inline(arrays_zip(start, next_vertices.alias("end"))))
        .where(start.lat != end.lat)
        .select(
            "zone",
            when(is_northward, start).otherwise(end).alias("south"),
            when(is_northward, end).otherwise(start).alias("north"),
        )
        .withColumn("band", explode(bands))
    )


def _latitude_band(latitude: Column) -> Column:
    clamped = greatest(lit(-90.0), least(lit(90.0), latitude))
    return floor(clamped * BANDS_PER_DEGREE)
