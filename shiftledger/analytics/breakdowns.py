"""Analysis of the breakdown events referenced in crew comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.numeric import total
from shiftledger.functions.text import extract_event_ids
from shiftledger.operators.components import connected_components
from shiftledger.operators.skew import build_lookup_table
from shiftledger.operators.timelog import combine_comments, log_entries
from shiftledger.sources.schemas import SHIFT_KEY
from shiftledger.sources.workspace import checkpoint_dataframe


def summarize_events(time_log: DataFrame, base_url: str) -> DataFrame:
    """Aggregate log entries, minutes, shifts and lines for each referenced event."""
    event_ids = F.array_distinct(extract_event_ids("combined_comments", base_url))
    return (
        log_entries(time_log)
        .select(*SHIFT_KEY, "minutes", F.explode(event_ids).alias("event_id"))
        .groupBy("event_id", *SHIFT_KEY)
        .agg(F.count("*").alias("entries"), total("minutes").alias("minutes"))
        .groupBy("event_id")
        .agg(
            F.sum("entries").alias("entries"),
            F.count_distinct("line").alias("lines"),
            F.count("*").alias("shifts"),
            F.sum("minutes").alias("minutes"),
            F.min("shift_date").alias("first_date"),
            F.max("shift_date").alias("last_date"),
        )
    )


def group_events_into_incidents(time_log: DataFrame, base_url: str) -> DataFrame:
    """Group events into incidents: the connected components of events referenced together.

    Each log row adds an edge from its minimum event id to every event it references, which gives
    the same components as all pairwise edges. The row is counted once, under that minimum id.
    """
    event_ids = F.array_distinct(extract_event_ids(combine_comments(), base_url))
    edges = checkpoint_dataframe(
        time_log.select(event_ids.alias("events"))
        .select(F.array_min("events").alias("a"), F.explode_outer("events").alias("b"))
        .filter(F.isnotnull("b"))
        .groupBy("a", "b")
        .count()
    )
    components = connected_components(edges.filter("a <> b"))
    nodes = (
        edges.groupBy(F.col("b").alias("node"))
        .agg(total(F.when(F.col("a") == F.col("b"), F.col("count"))).alias("entries"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    incidents = build_lookup_table(
        nodes,
        ["component"],
        F.min("node").alias("incident_id"),
        F.count("*").alias("incident_events"),
        F.sum("entries").alias("incident_entries"),
    )
    return nodes.join(incidents, "component").selectExpr(
        "node AS event_id", "incident_id", "incident_events", "incident_entries"
    )
