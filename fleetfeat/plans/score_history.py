"""Daily summaries of anomaly scores, and thresholds that follow from them.

A day's scores are stored as a quantile sketch of a few kilobytes per model version.
Sketches merge, so the distribution of any period comes from the summaries of its days
and no old score is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeat.functions.telemetry import nan_to_null
from fleetfeat.functions.time import utc_day
from fleetfeat.plans.monitoring import predictions
from fleetfeat.session import run_dir
from fleetfeat.sources.sinks import write_partitioned

#: Size of a sketch: ranks are off by about 0.2 % of the scores.
SKETCH_K = 1600
CONTAMINATION = 0.02
HISTORY_DAYS = 7


def scores_by_day(preds: DataFrame) -> DataFrame:
    """(model_uri, day, score) of every scored message; null and NaN left out."""
    score = nan_to_null("anomaly_score")
    return preds.where(score.isNotNull()).select("model_uri", utc_day("scored_at").alias("day"), score.alias("score"))


def store_summaries(preds: DataFrame, path: str) -> None:
    """Write one summary per model version and day: ``scored`` and the ``sketch``.  Days
    already stored are replaced."""
    summaries = scores_by_day(preds).groupBy("model_uri", "day").agg(
        F.count(F.lit(1)).alias("scored"), F.kll_sketch_agg_double("score", SKETCH_K).alias("sketch"))
    write_partitioned(summaries, path, "day")


def period_quantiles(summaries: DataFrame, quantiles: list[float]) -> DataFrame:
    """(model_uri, scored, quantiles) over all days of ``summaries``."""
    merged = summaries.groupBy("model_uri").agg(F.sum("scored").alias("scored"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("model_uri", "scored", F.array(*[F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))) for q in quantiles])
                         .alias("quantiles"))


def daily_thresholds(summaries: DataFrame, contamination: float = CONTAMINATION, days: int = HISTORY_DAYS) -> DataFrame:
    """(model_uri, day, scored, history, threshold): each day's anomaly threshold, the
    ``contamination`` quantile of the scores of the ``days`` before it; null without any."""
    later = F.explode(F.sequence(F.lit(1), F.lit(days)))
    history = (summaries.select("model_uri", "day", "scored", "sketch", later.alias("ahead"))
               .groupBy("model_uri", F.expr("date_add(day, ahead)").alias("day"))
               .agg(F.sum("scored").alias("history"), F.kll_merge_agg_double("sketch").alias("sketch")))
    threshold = F.kll_sketch_get_quantile_double("sketch", F.lit(contamination))
    known = history.select("model_uri", "day", "history", threshold.alias("threshold"))
    return summaries.select("model_uri", "day", "scored").join(known, ["model_uri", "day"], "left").select(
        "model_uri", "day", "scored", F.coalesce("history", F.lit(0)).alias("history"), "threshold")


def adaptive_alert_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's threshold from the week before, and how many of its scores it flags."""
    preds, path = predictions(spark, tables), f"{run_dir(spark, 'score-history')}/summaries"
    store_summaries(preds, path)
    # A sketch's answer is fixed once, before scores are compared with it.
    thresholds = daily_thresholds(spark.read.parquet(path)).checkpoint()
    flagged = (scores_by_day(preds).join(thresholds.select("model_uri", "day", "threshold"), ["model_uri", "day"])
               .groupBy("model_uri", "day").agg(F.count_if(F.col("score") < F.col("threshold")).alias("flagged")))
    return thresholds.join(flagged, ["model_uri", "day"]).select(
        "model_uri", "day", "scored", "history", "threshold", F.when(F.col("threshold").isNotNull(), F.col("flagged")).alias("flagged"))
