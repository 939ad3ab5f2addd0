"""What a trip usually costs, learnt from earlier trips.

A gradient-boosted forest predicts the metered fare from distance, duration, pickup hour and
weekday, and the two zones. A zone stands in the model as the median fare of trips that
begin or end there, so flat fares to and from an airport are learnt without a column for
every zone. Amounts of the trip itself are never inputs.

Fitting and scoring are distributed; only medians per zone, one number each, and the forest
itself are stored and shared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ZONES = {"PULocationID": "pickup_zone_fare", "DOLocationID": "dropoff_zone_fare"}
INPUTS = ["trip_distance", "trip_duration_minutes", "pickup_hour", "pickup_weekday", *ZONES.values()]
#: Zones with fewer trips than this have no median of their own.
MIN_ZONE_TRIPS = 20
#: Trips beyond these are as unusual as any; clipping keeps faulty meters from taking splits.
MAX_MILES, MAX_MINUTES = 200.0, 600.0
#: Fitting keeps its examples in memory and goes over them again and again, a part at a time.
EXAMPLES_PER_TASK = 200_000


@dataclass
class FareModel:
    """Median fares (``side``, ``zone``, ``fare``; null side for all trips) and the forest."""

    medians: DataFrame
    forest: GBTRegressionModel

    def save(self, path: str) -> None:
        self.medians.write.mode("overwrite").parquet(f"{path}/zone_fares")
        self.forest.write().overwrite().save(f"{path}/forest")

    @staticmethod
    def load(spark: SparkSession, path: str) -> FareModel:
        return FareModel(spark.read.parquet(f"{path}/zone_fares"), GBTRegressionModel.load(f"{path}/forest"))


def usable(trips: DataFrame) -> DataFrame:
    """Trips with finite, positive fare, distance and duration, copies of a trip taken once."""

    def positive(name: str) -> Column:
        return (F.col(name) > 0) & (F.col(name) < float("inf"))  # NaN sorts above all numbers

    ok = positive("fare_amount") & positive("trip_distance") & positive("trip_duration_minutes")
    return trips.where(ok).dropDuplicates(["trip_id"])


def median_fares(trips: DataFrame) -> DataFrame:
    """The median fare of all trips, and of those of each zone."""
    median = F.percentile_approx(F.col("fare_amount").cast("double"), 0.5).alias("fare")
    all_trips = trips.agg(median).select(F.lit(None).cast("string").alias("side"), F.lit(None).cast("long").alias("zone"), "fare")
    for side in ZONES:
        zones = trips.where(F.col(side).isNotNull()).groupBy(F.col(side).cast("long").alias("zone"))
        known = zones.agg(median, F.count("*").alias("n")).where(F.col("n") >= MIN_ZONE_TRIPS)
        all_trips = all_trips.union(known.select(F.lit(side), "zone", "fare"))
    return all_trips


def with_features(trips: DataFrame, medians: DataFrame, usual: float) -> DataFrame:
    """Add the model's inputs; a zone that is unknown counts as a usual one."""
    result = trips
    for side, name in ZONES.items():
        fares = medians.where(F.col("side") == side).select(F.col("zone").alias(side), F.col("fare").alias(name))
        result = result.join(fares, side, "left").withColumn(name, F.coalesce(name, F.lit(usual)))
    inputs = {
        "trip_distance": F.least(F.col("trip_distance").cast("double"), F.lit(MAX_MILES)),
        "trip_duration_minutes": F.least(F.col("trip_duration_minutes").cast("double"), F.lit(MAX_MINUTES)),
        "pickup_hour": F.hour("tpep_pickup_datetime").cast("double"),
        "pickup_weekday": F.dayofweek("tpep_pickup_datetime").cast("double"),
        **{name: F.col(name) for name in ZONES.values()},
    }
    named = result.select("trip_id", "fare_amount", *[inputs[i].alias(i) for i in INPUTS])
    return VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(named).select("trip_id", "fare_amount", "inputs")


def usual_fare(medians: DataFrame) -> float:
    return medians.where("side is null").first()["fare"]


def in_parts(examples: DataFrame, count: int) -> DataFrame:
    """Deal ``count`` examples into parts whose size does not grow with their number."""
    parts = -(-count // EXAMPLES_PER_TASK)
    return examples.repartition(parts, "trip_id") if parts > 1 else examples


def learn(trips: DataFrame) -> FareModel | None:
    """Fit a model to ``usable`` trips; None if there are none."""
    medians = median_fares(trips).checkpoint(eager=True)
    usual = usual_fare(medians)
    if usual is None:
        return None
    forest = GBTRegressor(
        featuresCol="inputs", labelCol="fare", predictionCol="expected_fare", lossType="absolute",
        maxIter=12, maxDepth=5, stepSize=0.3, subsamplingRate=0.7, seed=1,
    )
    examples = with_features(trips, medians, usual).withColumn("fare", F.col("fare_amount").cast("double"))
    return FareModel(medians, forest.fit(in_parts(examples, trips.count())))


def expected(trips: DataFrame, model: FareModel) -> DataFrame:
    """``trip_id``, ``fare_amount`` and ``expected_fare`` of ``usable`` trips."""
    scored = model.forest.transform(with_features(trips, model.medians, usual_fare(model.medians)))
    return scored.select("trip_id", "fare_amount", "expected_fare")


def errors(judged: DataFrame, model: FareModel) -> DataFrame:
    """Mean absolute error of the model over scored trips, beside that of the median fare alone."""
    fare = F.col("fare_amount").cast("double")
    return judged.agg(
        F.count("*").alias("trips"), F.avg(F.abs(F.col("expected_fare") - fare)).alias("model_error"),
        F.avg(F.abs(F.lit(usual_fare(model.medians)) - fare)).alias("median_error"),
    )
