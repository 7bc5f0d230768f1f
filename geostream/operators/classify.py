"""Per-device movement profiles and a vehicle-type classifier on them (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostream.schema import KNOWN_VEHICLE_TYPES

PROFILE_FEATURES = [
    "n_reports",
    "speed_mean",
    "speed_sd",
    "speed_max",
    "speed_p10",
    "speed_p50",
    "speed_p90",
    "zero_share",
    "elevation_mean",
    "elevation_sd",
    "lat_mean",
    "lon_mean",
    "lat_sd",
    "lon_sd",
]


def finite(c: str):
    """The column as a double, null when it is NaN or infinite (elevation and speed may be)."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def movement_profiles(records: DataFrame) -> DataFrame:
    """One row per device: speed, elevation and position statistics of its valid records.

    ``records`` has ``device_id``, ``speed``, ``elevation``, ``latitude``,
    ``longitude`` and ``vehicle_type_norm`` (null if unknown). The label is the
    device's most frequent known type (ties to the smaller text), null when it
    has none. All comes from one pass over the records.
    """
    s = finite("speed")
    e = finite("elevation")
    q = F.percentile_approx(s, [0.1, 0.5, 0.9], 1000)
    kind = F.col("vehicle_type_norm")
    # Sorted by falling count, then by text; types that the device never sent are null and skipped.
    ranked = [F.when(F.count_if(kind == t) > 0, F.struct((-F.count_if(kind == t)).alias("c"), F.lit(t).alias("t"))) for t in KNOWN_VEHICLE_TYPES]
    prof = records.groupBy("device_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_reports"),
        F.coalesce(F.avg(s), F.lit(0.0)).alias("speed_mean"),
        F.coalesce(F.stddev_samp(s), F.lit(0.0)).alias("speed_sd"),
        F.coalesce(F.max(s), F.lit(0.0)).alias("speed_max"),
        q.alias("q"),
        F.avg((s == 0).cast("double")).alias("zero_share"),
        F.coalesce(F.avg(e), F.lit(0.0)).alias("elevation_mean"),
        F.coalesce(F.stddev_samp(e), F.lit(0.0)).alias("elevation_sd"),
        F.avg(F.col("latitude").cast("double")).alias("lat_mean"),
        F.avg(F.col("longitude").cast("double")).alias("lon_mean"),
        F.coalesce(F.stddev_samp(F.col("latitude").cast("double")), F.lit(0.0)).alias("lat_sd"),
        F.coalesce(F.stddev_samp(F.col("longitude").cast("double")), F.lit(0.0)).alias("lon_sd"),
        F.array_min(F.array(*ranked))["t"].alias("label"),
    )
    return prof.select(
        "*",
        *[F.coalesce(F.col("q")[i], F.lit(0.0)).alias(n) for i, n in enumerate(("speed_p10", "speed_p50", "speed_p90"))],
    ).drop("q")


def is_training_device(device_id: str = "device_id"):
    """Devices whose id ends in a hex digit 0-b train the model; all others are held out."""
    return F.substring(F.col(device_id), -1, 1).rlike("^[0-9ab]$")


def train_and_predict(profiles: DataFrame, seed: int = 7) -> DataFrame:
    """Fit a random forest on training devices and predict held-out ones: ``device_id, predicted, label``."""
    labelled = profiles.where(F.col("label").isNotNull())
    train = labelled.where(is_training_device())
    test = labelled.where(~is_training_device())
    indexer = StringIndexer(inputCol="label", outputCol="label_ix", handleInvalid="keep").fit(train)
    assembler = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        labelCol="label_ix", featuresCol="features", numTrees=200, maxDepth=10, seed=seed, subsamplingRate=0.9
    )
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    model = Pipeline(stages=[assembler, forest]).fit(indexer.transform(train))
    scored = back.transform(model.transform(indexer.transform(test)))
    return scored.select("device_id", "predicted", "label")

