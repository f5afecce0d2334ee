"""Questions put to the analytics agent, grouped into working sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.operators.graph import rounds
from pricewell.operators.runlogs import tool_calls
from pricewell.plans.storage import materialise

TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def trace_spans(events: DataFrame, sql_tool: str = "run_sql") -> DataFrame:
    """First and last event of each trace, with the tokens and SQL calls of its turns.

    Identical events count once; those without a time in the form 2026-07-01T09:30:00Z are left out.
    """
    at = F.when(F.col("ts").rlike(TIMESTAMP), F.substring("ts", 1, 19).try_cast("timestamp_ntz"))
    of_turns = lambda value: F.coalesce(F.sum(F.when(F.col("event") == "turn", value)), F.lit(0)).cast("long")
    return (events.dropDuplicates().withColumn("at", at).where("at is not null").groupBy("trace_id")
            .agg(F.min("at").alias("start"), F.max("at").alias("end"), of_turns(F.col("input_tokens")).alias("input_tokens"),
                 of_turns(F.col("output_tokens")).alias("output_tokens"), of_turns(tool_calls(sql_tool)).alias("sql_calls")))


def _highest_so_far(traces: DataFrame, value: Column, name: str, last_row: int) -> DataFrame:
    """Adds the highest ``value`` of all traces up to ``last_row`` rows from each one, in order of their start.

    The order spans the whole log, but no task sorts it: each hour is gone through apart, starting from
    the highest value of the hours before. Only one row per hour meets in one task.
    """
    hours = traces.groupBy("hour").agg(F.max(value).alias("_hour"))
    before = hours.select("hour", F.max("_hour").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    inside = F.max(value).over(Window.partitionBy("hour").orderBy("start", "trace_id").rowsBetween(Window.unboundedPreceding, last_row))
    return traces.join(before, "hour").withColumn(name, F.greatest("_before", inside)).drop("_before")


def question_sessions(events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """One row per working session: its time, questions, tokens and SQL calls.

    A trace that starts ``gap`` or more after every earlier one has ended opens a session; any other joins the current one.
    """
    with rounds(events.sparkSession) as keep:
        traces = keep(trace_spans(events).withColumn("hour", F.date_trunc("hour", F.col("start"))), "traces")
        ended = _highest_so_far(traces, F.col("end"), "ended", -1)
        opens = F.col("ended").isNull() | (F.col("start") >= F.col("ended") + F.lit(gap))
        opened = keep(ended.withColumn("opened", F.when(opens, F.col("start"))), "opened")
        sessions = _highest_so_far(opened, F.col("opened"), "session_start", 0).groupBy("session_start").agg(
            F.max("end").alias("session_end"), F.count("*").alias("questions"), *[F.sum(c).alias(c) for c in ("input_tokens", "output_tokens", "sql_calls")])
        return materialise(sessions, "sessions")[0]
