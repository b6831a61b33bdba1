"""Exact nearest neighbours on a sphere, as joins on grid cells.

Positions become points on a unit sphere, cut into cubes whose sides halve from level to
level.  No date line or pole stands out there, and nearer on the sphere is nearer in a straight
line.  A search uses the finest level at which its own cube holds enough entries: all nearest ones
then lie within a cube's diagonal, so the next coarser cube and those around it hold them all.
Crowded places are thus searched in small cubes and empty ones in large cubes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The finest level; its cubes are 12 metres wide on the earth.
FINEST = 20

#: Bits for a cube's place along one axis.
AXIS_BITS = 21

#: Queries whose entries one task compares, on average; each may meet several hundred.
QUERIES_TOGETHER = 1_000


def _cube(level: Column) -> Column:
    """One number for the cube that holds a point at ``level``."""
    x, y, z = (F.floor((F.col("_point")[i] + 1) / 2 * F.pow(F.lit(2.0), level)).cast("long") + 1 for i in range(3))
    return F.shiftleft(F.shiftleft(x, AXIS_BITS) + y, AXIS_BITS) + z


def _with_point(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumn("_point", F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))


def nearest_on_sphere(queries: DataFrame, entries: DataFrame, k: int, within: Sequence[str] = ()) -> DataFrame:
    """The ``k`` entries nearest to each query by great-circle distance, or all if there are fewer.

    Both tables have ``id, latitude, longitude`` and the columns ``within``, in which a query and its
    entries agree; NULL agrees with nothing.  An entry with the query's own id does not count.
    Returns ``query_id`` and ``rank`` from 1 with all columns of the entry; at equal distance the smaller id comes
    first.  Rows without a position take no part.
    """
    # Cubes are few bytes but meet many entries, so the number of tasks follows that of the queries.
    # With fewer than Spark's default, a join would deal its rows anew, by their bytes; a broadcast would ignore it.
    spark = queries.sparkSession
    groups = queries.count() // QUERIES_TOGETHER
    tasks = max(groups + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def dealt(cubes: DataFrame) -> DataFrame:
        return cubes.repartition(tasks, *within, "_level", "_cube") if groups else cubes

    placed = "latitude is not null and longitude is not null"
    # At one position only the smallest ids can be among the nearest.
    spot = Window.partitionBy(*within, "latitude", "longitude").orderBy("id")
    held = entries.where(placed).withColumn("_nth", F.row_number().over(spot)).where(F.col("_nth") <= k + 1).drop("_nth")
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST))).alias("_level")
    leveled = _with_point(held).select("*", levels).withColumn("_cube", _cube(F.col("_level"))).drop("_point")
    crowded = leveled.groupBy(*within, "_level", "_cube").count().where(F.col("count") > k).drop("count")

    wanted = _with_point(queries.where(placed)).select(F.col("id").alias("query_id"), *within, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "_point")
    own = dealt(wanted.select("query_id", *within, "_point", levels).withColumn("_cube", _cube(F.col("_level"))).drop("_point"))
    finest = own.join(crowded.hint("merge") if groups else crowded, [*within, "_level", "_cube"]).groupBy("query_id").agg(F.max("_level").alias("_level"))
    around = [(dx << 2 * AXIS_BITS) + (dy << AXIS_BITS) + dz for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
    searched = (
        wanted.join(finest, "query_id", "left")
        .withColumn("_level", F.greatest(F.coalesce("_level", F.lit(0)) - 1, F.lit(0)))
        .withColumn("_step", F.explode(F.array(*(F.lit(step).cast("long") for step in around))))
        .withColumn("_cube", _cube(F.col("_level")) + F.col("_step"))
        .drop("_point", "_step")
    )
    searched = dealt(searched)
    pairs = searched.join(leveled.hint("merge") if groups else leveled, [*within, "_level", "_cube"]).where("query_id <> id")
    north, east = (F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), 2) for a, b in (("_lat", "latitude"), ("_lon", "longitude")))
    distance = north + F.cos(F.radians("_lat")) * F.cos(F.radians("latitude")) * east
    by_distance = Window.partitionBy("query_id").orderBy(distance, "id")
    return pairs.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k).select("query_id", "rank", *entries.columns)
