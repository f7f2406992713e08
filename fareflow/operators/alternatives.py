"""Ways around a surge price: another platform, or a short wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REACH_SECONDS = 900


def surge_alternatives(labelled: DataFrame, reach_seconds: int = REACH_SECONDS) -> DataFrame:
    """How many surge trips had a normally priced trip from the same zone in reach.

    Per licence and pick-up zone: ``surge_trips``; ``switch_trips``, for which another licence
    had a trip at normal price requested at most ``reach_seconds`` earlier or later;
    ``wait_trips``, for which the same licence had one later, within that time; and
    ``avoidable_trips`` with either. Trips without a label don't count.

    Trips of the same instant are counted first. Time is cut into slots as long as the reach,
    and normally priced trips also appear in the slots around their own. A window then never
    holds more than three slots of one zone, however busy the zone is.
    """
    reach = reach_seconds * 1_000_000
    moments = labelled.where(F.col("is_surge").isNotNull()).groupBy(
        "hvfhs_license_num", "PULocationID", F.unix_micros("request_datetime").alias("at")).agg(
        F.count_if(F.col("is_surge") == 1).alias("surges"), F.count_if(F.col("is_surge") == 0).alias("normal"))
    spread = moments.withColumn("away", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).where(
        "away = 0 or normal > 0").withColumn("slot", F.floor(F.col("at") / reach) + F.col("away"))
    zone = Window.partitionBy("PULocationID", "slot").orderBy("at")
    own = Window.partitionBy("PULocationID", "slot", "hvfhs_license_num").orderBy("at")
    seen = spread.select("*", (F.sum("normal").over(zone.rangeBetween(-reach, reach))
                               - F.sum("normal").over(own.rangeBetween(-reach, reach))).alias("others"),
                         F.coalesce(F.sum("normal").over(own.rangeBetween(1, reach)), F.lit(0)).alias("later"))
    surged = seen.where("away = 0 and surges > 0")

    def trips(condition: str, name: str):
        return F.sum(F.when(F.expr(condition), F.col("surges")).otherwise(0)).alias(name)

    return surged.groupBy("hvfhs_license_num", "PULocationID").agg(
        F.sum("surges").alias("surge_trips"), trips("others > 0", "switch_trips"), trips("later > 0", "wait_trips"),
        trips("others > 0 or later > 0", "avoidable_trips")).withColumn(
        "avoidable_share", F.col("avoidable_trips") / F.col("surge_trips"))
