"""Segments of the fleet: vehicles that are driven alike.

Vehicles are described by their mean speed, pedal and steering use, and parted by weighted k-means.
A vehicle weighs as much as it has readings. Good first centres come from a grid over the fleet: its
cells are summed up in Spark, and there are at most ``CELLS_A_SIDE ** 4`` of them however large the
fleet is. From there on every step assigns all vehicles and brings back one row per segment.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.keys import keyed_readings
from roadpulse.functions.speed import cents

STYLE = ("speed_mean", "accel_mean", "brake_mean", "steer_mean")
SCALED = tuple(f"{name}_scaled" for name in STYLE)
#: Grid cells are half a standard deviation wide and reach four to either side.
CELLS_A_SIDE = 16
FIRST_CENTRES_TRIED = 40
#: Centres have settled when none moves further than this, in standard deviations.
SETTLED = 1e-5


def vehicle_styles(driving: DataFrame) -> DataFrame:
    """Per vehicle with a value of each measure: its number of readings and its means."""
    readings = keyed_readings(driving, ["speed_kmh", "accel_step", "brake_step", "steer_angle"])
    return (readings.groupBy("vehicle_id")
            .agg(F.count("*").alias("n_readings"),
                 (F.sum(cents()) / (F.count("speed_kmh") * F.lit(100.0))).alias("speed_mean"),
                 F.avg("accel_step").alias("accel_mean"), F.avg("brake_step").alias("brake_mean"),
                 F.avg(F.abs("steer_angle")).alias("steer_mean"))
            .dropna(subset=list(STYLE)))


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("n_readings")) / F.sum("n_readings")


def with_scaled_styles(vehicles: DataFrame) -> DataFrame:
    """Means scaled to average 0 and standard deviation 1 over all readings; 0 where all are equal."""
    mean = vehicles.agg(*[_weighted_mean(F.col(c)).alias(c) for c in STYLE]).first()
    spread = vehicles.agg(*[
        F.when(F.max(c) > F.min(c), F.sqrt(_weighted_mean((F.col(c) - F.lit(mean[c])) ** 2))).alias(c)
        for c in STYLE]).first()
    return vehicles.withColumns({
        scaled: (F.col(c) - F.lit(mean[c])) / F.lit(spread[c]) if spread[c] else F.lit(0.0)
        for c, scaled in zip(STYLE, SCALED)})


def first_centres(vehicles: DataFrame, segments: int) -> np.ndarray:
    """The best of many k-means runs over the cells of a grid."""
    half = CELLS_A_SIDE // 2
    cell = [F.greatest(F.lit(-half), F.least(F.lit(half - 1), F.floor(F.col(c) * 2))).alias(f"cell_{c}") for c in SCALED]
    cells = np.array(vehicles.groupBy(*cell).agg(F.sum("n_readings"), *[_weighted_mean(F.col(c)) for c in SCALED])
                     .drop(*[f"cell_{c}" for c in SCALED]).collect(), dtype=float)
    weights, points = cells[:, 0], cells[:, 1:]
    order = np.lexsort(points.T)  # the same choices whatever order the cells come in
    weights, points = weights[order], points[order]
    draw = np.random.default_rng(0)
    squares = lambda centres: ((points[:, None] - centres[None]) ** 2).sum(axis=2)

    def tried() -> tuple[float, np.ndarray]:
        centres = points[[draw.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < min(segments, len(points)):
            far = squares(centres).min(axis=1) * weights
            centres = np.vstack([centres, points[draw.choice(len(points), p=far / far.sum())]])
        for _ in range(50):
            nearest = squares(centres).argmin(axis=1)
            moved = np.array([np.average(points[nearest == i], axis=0, weights=weights[nearest == i])
                              if (nearest == i).any() else centre for i, centre in enumerate(centres)])
            if np.allclose(moved, centres):
                break
            centres = moved
        return float((squares(centres).min(axis=1) * weights).sum()), centres

    return min((tried() for _ in range(FIRST_CENTRES_TRIED)), key=lambda found: found[0])[1]


def _square(centre: np.ndarray) -> Column:
    return sum((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(SCALED, centre))


def _with_nearest(vehicles: DataFrame, centres: np.ndarray) -> DataFrame:
    choices = [F.struct(_square(centre).alias("square"), F.lit(i).alias("centre")) for i, centre in enumerate(centres)]
    return vehicles.withColumn("nearest", F.array_min(F.array(*choices)))


def driving_style_segments(driving: DataFrame, segments: int = 5) -> DataFrame:
    """Each vehicle's driving style, its segment and its distance from the segment's centre.

    Segments are numbered from 1 by rising mean speed. There are fewer of them only if fewer
    vehicles differ. An empty table gives an empty result.
    """
    vehicles = with_scaled_styles(vehicle_styles(driving).checkpoint()).checkpoint()
    result = ["vehicle_id", *STYLE]
    if vehicles.isEmpty():
        return vehicles.select(*result, F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    centres = first_centres(vehicles, segments)
    while True:
        found = (_with_nearest(vehicles, centres).groupBy("nearest.centre")
                 .agg(F.array(*[_weighted_mean(F.col(c)) for c in SCALED]).alias("mean"),
                      F.max(F.struct(F.col("nearest.square") * F.col("n_readings"), F.array(*SCALED))).alias("furthest"))
                 .orderBy("centre").collect())
        means = np.array([row["mean"] for row in found])
        # Segments that are missing or have lost all vehicles start anew at those worst placed.
        worst = sorted((row["furthest"] for row in found if row["furthest"][0] > 1e-12), reverse=True)
        anew = [point for _, point in worst[:segments - len(found)]]
        if not anew and (len(means) < len(centres) or np.abs(means - centres).max() < SETTLED):
            break
        centres = np.vstack([means, *anew])
    # Vehicles are dealt by the settled centres; distances are from the mean of those dealt.
    by_speed = sorted(found, key=lambda row: row["mean"][0])
    segment = F.array_position(F.array(*[F.lit(row["centre"]) for row in by_speed]), F.col("nearest.centre"))
    distance = F.element_at(F.array(*[F.sqrt(_square(row["mean"])) for row in by_speed]), F.col("segment"))
    return (_with_nearest(vehicles, centres).withColumn("segment", segment.cast("int"))
            .select(*result, "segment", distance.alias("distance")))
