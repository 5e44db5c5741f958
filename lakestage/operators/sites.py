"""Sites for charging, chosen so that as many vehicles as possible have one nearby.

Each site is the point with the most vehicles nearby that no earlier site covers.
Vehicles at one point are first reduced to a row.  The vehicles near each point are
counted once; a new site changes the counts of points within twice the radius only.
So a point with more vehicles nearby than all others in that distance is sure to become
a site, whatever is chosen elsewhere, and each pass takes all such points among the best.
"""

from __future__ import annotations

from itertools import accumulate, product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakestage.functions.geo import EARTH_KM, cube, distance_km, point_lat, point_lon

SLACK_KM = 0.001  # widens searches that an exact distance follows
BEST = 2_000  # points with the most vehicles nearby that a pass looks at


def _near(points: DataFrame, vehicles: DataFrame, radius_km: float) -> DataFrame:
    """``lon`` and ``lat`` of points with ``near``, the vehicles within the radius, if any."""
    axes = ["cube1", "cube2", "cube3"]
    steps = F.array(*(F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=3)))
    reached = points.select("lon", "lat", *axes, F.explode(steps).alias("step")).select(
        "lon", "lat", *((F.col(axis) + F.col("step")[i]).alias(axis) for i, axis in enumerate(axes)))
    placed = vehicles.select(F.col("lon").alias("other_lon"), F.col("lat").alias("other_lat"), "vehicles", *axes)
    within = distance_km(F.col("lon"), F.col("lat"), F.col("other_lon"), F.col("other_lat")) <= radius_km
    return reached.join(placed, axes).where(within).groupBy("lon", "lat").agg(
        F.sum("vehicles").alias("near"))


def _certain(best: list[Row], radius_km: float) -> list[Row]:
    """The points, of a list in order of choice, without an earlier one in twice the radius."""
    lon, lat = (np.radians([point[c] for point in best]) for c in ("lon", "lat"))
    place = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1) * EARTH_KM
    # Straight lines are shorter than arcs, so no neighbour is missed.
    return [point for i, point in enumerate(best)
            if (np.linalg.norm(place[:i] - place[i], axis=1) > 2 * radius_km + SLACK_KM).all()]


def charging_sites(rows: DataFrame, sites: int = 25, radius_km: float = 10.0) -> DataFrame:
    """``site_no``, ``lon``, ``lat``, ``new_vehicles`` and ``covered_share`` in order of choice.

    Rows need a ``vehicle_location`` on the globe; others are left out.  Ties go to
    the lowest longitude, then latitude.  The plan ends once every vehicle is covered.
    """
    located = rows.select(point_lon(F.col("vehicle_location")).alias("lon"),
                          point_lat(F.col("vehicle_location")).alias("lat"))
    points = (located.where(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
              .groupBy("lon", "lat").agg(F.count("*").alias("vehicles"))
              .select("*", *(axis.alias(f"cube{i}") for i, axis in enumerate(
                  cube(F.col("lon"), F.col("lat"), radius_km + SLACK_KM), 1))).checkpoint())
    total = points.agg(F.sum("vehicles")).first()[0]
    state = points.join(_near(points, points, radius_km), ["lon", "lat"]).checkpoint()
    plan: list[tuple[int, float, float]] = []  # sorted in order of choice
    while True:
        best = state.where("near > 0").orderBy(F.desc("near"), "lon", "lat").limit(BEST).collect()
        if not best or len(plan) >= sites and plan[sites - 1] < (-best[0]["near"], best[0]["lon"], best[0]["lat"]):
            break
        chosen = _certain(best, radius_km)
        plan = sorted(plan + [(-site["near"], site["lon"], site["lat"]) for site in chosen])
        away = F.array_min(F.transform(
            F.array(*(F.array(F.lit(site["lon"]), F.lit(site["lat"])) for site in chosen)),
            lambda site: distance_km(site[0], site[1], F.col("lon"), F.col("lat"))))
        told = state.withColumn("away", away)
        lost = _near(told.where(F.col("away") <= 2 * radius_km + SLACK_KM),
                     told.where((F.col("away") <= radius_km) & (F.col("vehicles") > 0)), radius_km)
        state = told.join(lost.withColumnRenamed("near", "lost"), ["lon", "lat"], "left").select(
            "lon", "lat", "cube1", "cube2", "cube3",
            F.when(F.col("away") <= radius_km, 0).otherwise(F.col("vehicles")).alias("vehicles"),
            (F.col("near") - F.coalesce("lost", F.lit(0))).alias("near")).checkpoint()
    covered = accumulate(-near for near, _, _ in plan)
    return rows.sparkSession.createDataFrame(
        [(i, lon, lat, -near, so_far / total)
         for i, ((near, lon, lat), so_far) in enumerate(zip(plan[:sites], covered), 1)],
        "site_no int, lon double, lat double, new_vehicles bigint, covered_share double")
