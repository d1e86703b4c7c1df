"""Hourly speed summaries from which any range of dates can be answered.

Each hour and area has exact counts and two mergeable sketches: one of its vehicles, one of its
speeds. Ranges are merged from these rows alone, and the driving table is not read again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.keys import keyed_readings
from roadpulse.functions.speed import cents
from roadpulse.functions.timecols import hour_start, utc_date
from roadpulse.schemas import SPEED

#: Vehicle sketches have 2**14 registers: a standard error of 0.8 %.
VEHICLE_PRECISION = 14
#: Speed sketches of this size keep quantiles within half a percent of their rank.
SPEED_PRECISION = 800


def hourly_summaries(driving: DataFrame) -> DataFrame:
    """Per UTC hour and area (null for readings without one): counts and sketches.

    Hours don't share keys, so the days of ``driving`` can be summarised one at a time.
    """
    return (keyed_readings(driving, ["area_id", "speed_kmh"])
            .groupBy(utc_date("event_time").alias("event_date"), hour_start("event_time").alias("hour_start"), "area_id")
            .agg(F.count("*").alias("n_readings"), F.count("speed_kmh").alias("n_speeds"),
                 F.hll_sketch_agg("vehicle_id", VEHICLE_PRECISION).alias("vehicles"),
                 F.kll_sketch_agg_bigint(cents("speed_kmh"), SPEED_PRECISION).alias("speeds")))


def summary_by_range(summaries: DataFrame, ranges: Mapping[str, Column]) -> DataFrame:
    """Readings, vehicles and speed quantiles per range and area; area null is all areas together.

    ``ranges`` names kinds of ranges and gives, for each, the first day of the range that an
    ``event_date`` belongs to.
    """
    kinds = F.array(*[F.struct(F.lit(kind).alias("period"), start.alias("period_start"))
                      for kind, start in ranges.items()])
    places = F.array_compact(F.array(
        F.struct(F.lit(True).alias("everywhere"), F.lit(None).cast("string").alias("area_id")),
        F.when(F.col("area").isNotNull(), F.struct(F.lit(False).alias("everywhere"), F.col("area").alias("area_id")))))
    quantile = lambda q: F.when(F.col("n_speeds") > 0, (F.kll_sketch_get_quantile_bigint("speeds", F.lit(q))
                                                        .cast("decimal(18,0)") / 100).cast(SPEED))
    return (summaries.withColumnRenamed("area_id", "area").select("*", F.inline(kinds)).select("*", F.inline(places))
            .groupBy("period", "period_start", "everywhere", "area_id")
            .agg(F.sum("n_readings").alias("n_readings"), F.sum("n_speeds").alias("n_speeds"),
                 F.hll_union_agg("vehicles").alias("vehicles"), F.kll_merge_agg_bigint("speeds").alias("speeds"))
            .select("period", "period_start", "area_id", "n_readings", "n_speeds",
                    F.hll_sketch_estimate("vehicles").alias("approx_vehicles"),
                    quantile(0.5).alias("p50_kmh"), quantile(0.9).alias("p90_kmh")))


def calendar_ranges(summaries: DataFrame) -> dict[str, Column]:
    """Days, weeks from Monday to Sunday, and all dates at once."""
    return {"day": F.col("event_date"), "week": F.date_sub("event_date", F.weekday("event_date")),
            "all": summaries.agg(F.min("event_date")).scalar()}
