"""How strongly the sensors of a device move together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sensor_pair_correlation(readings: DataFrame, min_rounds: int = 30) -> DataFrame:
    """Pearson correlation of each pair of a device's sensors over the rounds in which both have a value.

    Sensors of one round share device and time; a value stored several times counts once (the
    greatest).  Pairs with fewer than ``min_rounds`` rounds are left out.  A sensor that never
    changes correlates with nothing (NULL).  Rounds are paired in place and only sums are
    shuffled by pair, so a busy device is reduced before it meets in one task.
    """
    values = readings.where("sensor_val IS NOT NULL").groupBy("device_id", "time", "sensor_type").agg(F.max("sensor_val").alias("value"))
    rounds = values.groupBy("device_id", "time").agg(F.array_sort(F.collect_list(F.struct("sensor_type", "value"))).alias("sensors"))
    after = F.transform("sensors", lambda a, i: F.transform(F.slice("sensors", i + 2, F.size("sensors")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = rounds.where(F.size("sensors") > 1).select("device_id", F.inline(F.flatten(after)))
    # corr() fails where a sensor never changes.
    correlation = F.try_divide(F.covar_pop("a.value", "b.value"), F.stddev_pop("a.value") * F.stddev_pop("b.value"))
    stats = pairs.groupBy("device_id", F.col("a.sensor_type").alias("sensor_a"), F.col("b.sensor_type").alias("sensor_b")).agg(
        F.count(F.lit(1)).alias("rounds"), correlation.alias("correlation")
    )
    return stats.where(F.col("rounds") >= min_rounds)
