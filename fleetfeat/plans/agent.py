"""Alert-agent event stream: per-conversation summaries and event counts.

Events are identified by (conv_id, seq); repeated deliveries are dropped first
(with a map-side combined aggregation), so counts and texts see each event once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeat.sources.tables import load


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per (conv_id, seq)."""
    return events.dropDuplicates(["conv_id", "seq"])


def assemble_text(events: DataFrame) -> DataFrame:
    """Per conversation: token texts concatenated in seq order and event facts."""
    typ = F.col("event_type")
    frag = F.when(typ == "token", F.struct("seq", F.coalesce(F.col("text"), F.lit("")).alias("text")))
    g = events.groupBy("conv_id").agg(
        F.collect_list(frag).alias("_frags"),
        F.count_if(typ == "token").alias("tokens"),
        F.count_if(typ == "tool_start").alias("tools"),
        F.max((typ == "done").cast("int")).alias("_done"),
        F.min("emitted_at").alias("first_at"), F.max("emitted_at").alias("last_at"))
    summary = F.array_join(F.transform(F.array_sort("_frags"), lambda x: x["text"]), "")
    return g.select("conv_id", summary.alias("summary"), "tokens", "tools",
                    (F.col("_done") == 1).alias("completed"), "first_at", "last_at")


def agent_summary_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each conversation's final summary rebuilt from its streamed token events."""
    return assemble_text(distinct_events(load(spark, tables, "agent_events")))


AGENT_SUMMARY_TEXT_SQL = """
WITH e AS (SELECT * FROM agent_events QUALIFY row_number() OVER (PARTITION BY conv_id, seq ORDER BY emitted_at) = 1)
SELECT conv_id, coalesce(string_agg(CASE WHEN event_type = 'token' THEN coalesce(text, '') END, '' ORDER BY seq), '') AS summary,
  count_if(event_type = 'token') AS tokens, count_if(event_type = 'tool_start') AS tools,
  bool_or(event_type = 'done') AS completed, timezone('UTC', min(emitted_at)) AS first_at,
  timezone('UTC', max(emitted_at)) AS last_at
FROM e GROUP BY conv_id
"""


def agent_event_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct events per conversation and event type."""
    ev = distinct_events(load(spark, tables, "agent_events"))
    return ev.groupBy("conv_id", "event_type").agg(F.count(F.lit(1)).alias("events"))


AGENT_EVENT_COUNTS_SQL = """
SELECT conv_id, event_type, count(DISTINCT seq) AS events FROM agent_events GROUP BY 1, 2
"""
