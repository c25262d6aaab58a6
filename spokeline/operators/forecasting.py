"""Demand forecast and rider-type classifier, trained on trips before a cut-off date.

Forecast: for each station, hour of day and day type (weekday or weekend),
the median of the daily departure counts over all training days of that
type, days without departures counted as zero. The median minimises mean
absolute error, and sparse hourly counts are mostly zero, where a mean
overshoots. Only non-zero (station, day, hour) cells are ever materialised;
the zeros are counted, not generated.

Classifier: logistic regression (MLlib) on ride features: duration, hour
and weekday, round trip, distance, rider age and gender, and the start
station's share of customers in the training data.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.geo import haversine

FORECAST_FROM = "2024-06-01"
FORECAST_TO = "2024-06-30"


def _day_type(d: Column) -> Column:
    return (F.weekday(d) >= 5).cast("int")


def hourly_forecast(trips: DataFrame, start: str = FORECAST_FROM, end: str = FORECAST_TO) -> DataFrame:
    """(station_id, hour_start, predicted) for every hour from ``start`` to ``end`` inclusive.

    ``trips`` are staged rides; only those starting before ``start`` are used.
    """
    cutoff = F.lit(start).cast("date")
    train = trips.where(F.col("start_station_id").isNotNull() & F.col("starttime").isNotNull()
                        & (F.to_date("starttime") < cutoff))
    cells = (train.groupBy("start_station_id", F.to_date("starttime").alias("d"), F.hour("starttime").alias("h"))
             .agg(F.count(F.lit(1)).alias("n")))
    first_day = train.agg(F.min(F.to_date("starttime")).alias("lo"))
    days = (first_day.select(F.explode(F.sequence("lo", F.date_sub(cutoff, 1))).alias("d"))
            .groupBy(_day_type(F.col("d")).alias("t")).agg(F.count(F.lit(1)).alias("days")))
    per_key = (cells.groupBy("start_station_id", "h", _day_type(F.col("d")).alias("t"))
               .agg(F.sort_array(F.collect_list("n")).alias("vals"))
               .join(F.broadcast(days), "t"))
    zeros = (F.col("days") - F.size("vals")).cast("int")
    k = F.floor((F.col("days") + 1) / 2).cast("int")
    median = F.when(k <= zeros, F.lit(0.0)).otherwise(F.element_at("vals", (k - zeros).cast("int")).cast("double"))
    medians = per_key.select("start_station_id", "h", "t", median.alias("predicted"))

    stations = train.select("start_station_id").distinct()
    hours = F.sequence(F.lit(start).cast("timestamp_ntz"),
                       F.lit(end).cast("timestamp_ntz") + F.expr("INTERVAL 23 HOURS"),
                       F.expr("INTERVAL 1 HOUR"))
    grid = stations.select("start_station_id", F.explode(hours).alias("hour_start"))
    keyed = grid.select("start_station_id", "hour_start", F.hour("hour_start").alias("h"),
                        _day_type(F.to_date("hour_start")).alias("t"))
    return (keyed.join(medians, ["start_station_id", "h", "t"], "left")
            .select(F.col("start_station_id").alias("station_id"), "hour_start",
                    F.coalesce("predicted", F.lit(0.0)).alias("predicted")))


LABELS = ("Subscriber", "Customer")


def ride_features(trips: DataFrame) -> DataFrame:
    """Numeric features of each ride (no membership or user type)."""
    hour = F.hour("starttime")
    dist = haversine(F.col("start_station_latitude"), F.col("start_station_longitude"),
                     F.col("end_station_latitude"), F.col("end_station_longitude"))
    age = F.lit(2024) - F.col("birth_year")
    plausible_age = age.between(10, 100)
    return trips.select(
        "*",
        F.log1p(F.greatest(F.coalesce(F.col("tripduration"), F.lit(0)), F.lit(0)).cast("double")).alias("f_dur"),
        F.sin(hour * (2 * math.pi / 24)).alias("f_hs"), F.cos(hour * (2 * math.pi / 24)).alias("f_hc"),
        (F.weekday("starttime") >= 5).cast("double").alias("f_weekend"),
        F.coalesce((F.col("start_station_id") == F.col("end_station_id")).cast("double"), F.lit(0.0)).alias("f_round"),
        F.log1p(F.coalesce(F.least(dist, F.lit(50.0)), F.lit(0.0))).alias("f_dist"),
        F.when(plausible_age, age / 100.0).otherwise(0.0).alias("f_age"),
        (~F.coalesce(plausible_age, F.lit(False))).cast("double").alias("f_age_missing"),
        *[F.coalesce((F.col("gender") == g).cast("double"), F.lit(0.0)).alias(f"f_g{g}") for g in (0, 1, 2)],
    )


FEATURES = ["f_dur", "f_hs", "f_hc", "f_weekend", "f_round", "f_dist", "f_age", "f_age_missing",
            "f_g0", "f_g1", "f_g2", "f_station"]


def station_customer_share(train: DataFrame, prior_weight: float = 20.0) -> DataFrame:
    """Smoothed share of customers among each start station's labelled training rides."""
    overall = train.select(F.avg("label")).scalar()
    per = train.groupBy("start_station_id").agg(F.sum("label").alias("_c"), F.count(F.lit(1)).alias("_n"))
    return per.select(
        "start_station_id",
        ((F.col("_c") + F.lit(prior_weight) * overall) / (F.col("_n") + F.lit(prior_weight))).alias("f_station"))


def classify_membership(trips: DataFrame, cutoff: str = FORECAST_FROM, end: str = FORECAST_TO) -> DataFrame:
    """Train on labelled rides before ``cutoff``; score every ride from ``cutoff`` to ``end``."""
    day = F.to_date("starttime")
    labelled = trips.where(F.col("membership_type").isin(*LABELS)).withColumn(
        "label", (F.col("membership_type") == "Customer").cast("double"))
    train = ride_features(labelled.where(day < F.lit(cutoff).cast("date")))
    # A small row per station: sent to all tasks, so that no ride is shuffled to meet it.
    shares = F.broadcast(station_customer_share(train))
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    train = train.join(shares, "start_station_id", "left").na.fill({"f_station": prior})
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4)])
    model = pipeline.fit(train)
    scoring = (ride_features(trips.where((day >= F.lit(cutoff).cast("date")) & (day <= F.lit(end).cast("date"))))
               .join(shares, "start_station_id", "left").na.fill({"f_station": prior}))
    scored = model.transform(scoring)
    p = vector_to_array("probability")[1]
    return scored.select("starttime", "bikeid", "start_station_id", "end_station_id", "tripduration",
                         p.alias("p_customer"),
                         F.when(p >= 0.5, "Customer").otherwise("Subscriber").alias("predicted"))


WINDOW_STEP = "INTERVAL 10 MINUTES"
LEAD_TIME = "INTERVAL 1 HOUR"
RECENT_LEVELS = 3
SMOOTHING = [step / 10 for step in range(11)]


def station_levels(status: DataFrame) -> DataFrame:
    """Each station's mean number of available bikes per window; repeated rows count once."""
    return (status.where(F.col("station_id").isNotNull() & F.col("num_bikes_available").isNotNull()).distinct()
            .groupBy("station_id", "window_start").agg(F.avg("num_bikes_available").alias("level")))


def known_levels(levels: DataFrame, last: Column) -> DataFrame:
    """What is known of a station an hour before each window up to ``last``: its latest level, and the mean of the latest few.

    A level is the latest one known from an hour after its window until an
    hour after the station's next window, so each level names the windows it
    serves and no window searches for its level.
    """
    by_time = Window.partitionBy("station_id").orderBy("window_start")
    lead = F.expr(LEAD_TIME)
    known = levels.select(
        "station_id", F.col("level").alias("latest"), F.avg("level").over(by_time.rowsBetween(1 - RECENT_LEVELS, 0)).alias("recent"),
        (F.col("window_start") + lead).alias("since"),
        F.coalesce(F.lead("window_start").over(by_time) + lead - F.expr(WINDOW_STEP), last).alias("until"))
    until = F.least("until", last)
    return known.where(F.col("since") <= until).select(
        "station_id", "latest", "recent", F.explode(F.sequence("since", until, F.expr(WINDOW_STEP))).alias("window_start"))


def availability_forecast(status: DataFrame, since: str) -> DataFrame:
    """Each station's expected bikes in every window from ``since`` on, from what was known an hour before.

    The forecast lies between the latest known level, which follows real
    change, and the mean of the latest few, which evens out chance. How far it
    leans to the mean is learned from the windows before the first forecast
    one, by the mean absolute error; without any, the latest level is repeated.
    """
    levels = station_levels(status)
    windows = status.select("window_start").distinct()
    first = F.lit(since).cast("timestamp_ntz")
    known = known_levels(levels, windows.select(F.max("window_start")).scalar())
    blend = lambda weight: F.greatest(F.col("latest") + weight * (F.col("recent") - F.col("latest")), F.lit(0.0))
    errors = (known.where(F.col("window_start") < first).join(levels, ["station_id", "window_start"])
              .agg(*[F.avg(F.abs(blend(w) - F.col("level"))) for w in SMOOTHING]).first())
    weight = 0.0 if errors[0] is None else min(zip(errors, SMOOTHING))[1]
    return (known.where(F.col("window_start") >= first).join(windows, "window_start", "left_semi")
            .select("station_id", "window_start", blend(weight).alias("predicted")))
