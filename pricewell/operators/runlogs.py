"""Build-run logs and question traces read as tables.

Run results and manifests are JSON text per run. They are parsed with
declared schemas; text that is NULL or not a JSON object counts as missing.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAIL_STATUSES = ["fail", "error", "runtime error"]
WARN_STATUS = "warn"
MAX_SQL_CHARS = 6000

RESULT = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("relation_name", T.StringType()),
    T.StructField("compiled_code", T.StringType()),
])
RUN_RESULTS = T.StructType([
    T.StructField("metadata", T.StructType([
        T.StructField("dbt_version", T.StringType()),
        T.StructField("invocation_id", T.StringType()),
        T.StructField("generated_at", T.StringType()),
    ])),
    T.StructField("args", T.StructType([T.StructField("which", T.StringType())])),
    T.StructField("results", T.ArrayType(RESULT)),
])
NODE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("original_file_path", T.StringType()),
    T.StructField("compiled_path", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("attached_node", T.StringType()),
    T.StructField("depends_on", T.StructType([T.StructField("nodes", T.ArrayType(T.StringType()))])),
    T.StructField("test_metadata", T.StructType([T.StructField("name", T.StringType())])),
])
MANIFEST = T.StructType([T.StructField("nodes", T.MapType(T.StringType(), NODE))])


def parse_json_object(text: Column, schema: T.StructType) -> Column:
    """Parsed JSON object, or NULL when the text is NULL, malformed or not an object."""
    # The keys of an object are found whatever its size; strings in it may be as long as a column holds.
    return F.when(F.json_object_keys(text).isNotNull(), F.from_json(text, schema, {"maxStringLen": str(2**31 - 1)}))


def parsed_runs(runs: DataFrame) -> DataFrame:
    """Runs with their parsed results and manifest nodes."""
    return runs.select("run_id",
                       parse_json_object(F.col("results_json"), RUN_RESULTS).alias("_run"),
                       parse_json_object(F.col("manifest_json"), MANIFEST)["nodes"].alias("_nodes"))


def _status(c: Column) -> Column:
    return F.lower(F.coalesce(c, F.lit("")))


def _subject(node: Column) -> Column:
    """What a test node checks: its attached node, else its first dependency; NULL for other nodes."""
    attached = F.when(F.length(node["attached_node"]) > 0, node["attached_node"])
    return F.when(node["resource_type"] == "test", F.coalesce(attached, F.try_element_at(node["depends_on"]["nodes"], F.lit(1))))


def failed_results(runs: DataFrame) -> DataFrame:
    """One row per failed result ``r`` of each run, with its lower-case ``status`` and the run's parsed logs."""
    results = F.coalesce(F.col("_run.results"), F.array().cast(T.ArrayType(RESULT)))
    return (parsed_runs(runs).select("run_id", F.col("_run.metadata.generated_at").alias("generated_at"), "_nodes", F.explode(results).alias("r"))
            .withColumn("status", _status(F.col("r.status"))).filter(F.col("status").isin(FAIL_STATUSES)))


def run_failures(runs: DataFrame) -> DataFrame:
    """Failed nodes of each run, named and typed from the run's manifest.

    A test's subject is its attached node, else its first dependency. Compiled
    SQL is cut to a fixed length, with the number of dropped characters kept.
    """
    results = failed_results(runs)
    node = F.try_element_at(F.col("_nodes"), F.col("r.unique_id"))
    rtype = F.coalesce(node["resource_type"], F.lit("unknown"))
    code = F.col("r.compiled_code")
    return results.select(
        "run_id", F.col("r.unique_id").alias("unique_id"), "status",
        F.coalesce(F.when(F.length(node["name"]) > 0, node["name"]), F.col("r.unique_id")).alias("name"),
        rtype.alias("resource_type"),
        node["original_file_path"].alias("original_file_path"),
        _subject(node).alias("subject"),
        F.col("r.failures").alias("failures"),
        F.col("r.message").alias("message"),
        F.substring(code, 1, MAX_SQL_CHARS).alias("compiled_code"),
        F.coalesce(F.greatest(F.length(code) - F.lit(MAX_SQL_CHARS), F.lit(0)), F.lit(0)).cast("bigint").alias("code_cut"))


def dependents(start: str, needed_by: dict[str, list[str]]) -> dict[str, int]:
    """Every node that needs ``start``, directly or through others, with the fewest steps to it; never ``start`` itself."""
    steps, front, distance = {start: 0}, [start], 0
    while front:
        distance += 1
        front = [n for n in dict.fromkeys(n for node in front for n in needed_by.get(node, ())) if n not in steps]
        steps.update(dict.fromkeys(front, distance))
    del steps[start]
    return steps


def _taken_down(failed: pd.Series, starts: pd.Series, nodes: pd.Series, needs: pd.Series) -> pd.Series:
    runs = []
    for run_failed, run_starts, run_nodes, run_needs in zip(failed, starts, nodes, needs):
        needed_by = defaultdict(list)
        for node, needed in zip(run_nodes, run_needs):
            for n in needed if needed is not None else ():
                needed_by[n].append(node)
        reached = {start: dependents(start, needed_by) for start in set(run_starts)}
        runs.append([{"failed_id": f, "affected_id": node, "distance": d} for f, start in zip(run_failed, run_starts) for node, d in reached[start].items()])
    return pd.Series(runs)


def failure_reach(runs: DataFrame) -> DataFrame:
    """Per run and failed node, every node that depends on it, directly or through others, and the fewest steps to it.

    A failed test stops what depends on the table it checks, so its search starts there. Tests are neither listed
    nor passed through, and loops end the search. A run's whole graph lies in its own row, so nothing is shuffled.
    """
    node = lambda r: F.try_element_at(F.col("_nodes"), r["unique_id"])
    start = lambda r: F.when(node(r)["resource_type"] == "test", _subject(node(r))).otherwise(r["unique_id"])
    failed = F.filter(F.col("_run.results"), lambda r: _status(r["status"]).isin(FAIL_STATUSES))
    failed = F.array_distinct(F.transform(failed, lambda r: F.struct(r["unique_id"].alias("id"), start(r).alias("start"))))
    models = F.filter(F.map_entries("_nodes"), lambda e: ~e["value"]["resource_type"].eqNullSafe(F.lit("test")))
    search = F.pandas_udf(_taken_down, "array<struct<failed_id:string,affected_id:string,distance:int>>")
    return (parsed_runs(runs).select("run_id", F.filter(failed, lambda f: f["start"].isNotNull()).alias("f"), models.alias("m")).where((F.size("f") > 0) & (F.size("m") > 0))
            .select("run_id", F.explode(search("f.id", "f.start", "m.key", F.transform("m", lambda e: e["value"]["depends_on"]["nodes"]))).alias("r"))
            .select("run_id", "r.*"))


def run_summary(runs: DataFrame) -> DataFrame:
    """Per run: failure and warning counts and 'clean', 'failures_found' or
    'no_run_results'. Counting is done inside each row's result array, so
    the summary needs no shuffle."""
    p = parsed_runs(runs)
    res = F.coalesce(F.col("_run.results"), F.array().cast(T.ArrayType(RESULT)))
    n_fail = F.size(F.filter(res, lambda r: _status(r["status"]).isin(FAIL_STATUSES))).cast("bigint")
    n_warn = F.size(F.filter(res, lambda r: _status(r["status"]) == WARN_STATUS)).cast("bigint")
    outcome = (F.when(F.col("_run").isNull(), F.lit("no_run_results"))
               .when(F.col("n_failures") > 0, F.lit("failures_found"))
               .otherwise(F.lit("clean")))
    return (p.select("run_id", "_run", n_fail.alias("n_failures"), n_warn.alias("n_warnings"))
            .withColumn("outcome", outcome)
            .select("run_id", "n_failures", "n_warnings", "outcome"))


def test_history(runs: DataFrame) -> DataFrame:
    """Per data test over all runs: what it checks, how often it failed, and since when it has been failing.

    Runs are ordered by the time they were generated, a missing time first, then by run. Skipped
    entries don't count, and a warning is no failure. The current series of failures is what
    came after the test's last run without one, so a test with any number of runs is summed up in
    parts and never sorted in one task.
    """
    entries = F.filter(F.col("_run.results"), lambda r: r["unique_id"].startswith("test.") & (_status(r["status"]) != "skipped"))
    entry = lambda r: F.struct(r["unique_id"].alias("unique_id"), _status(r["status"]).isin(FAIL_STATUSES).alias("failed"),
                               F.try_element_at(F.col("_nodes"), r["unique_id"]).alias("node"))
    at = F.struct(F.col("_run.metadata.generated_at").alias("generated_at"), "run_id")
    seen = (parsed_runs(runs).select(at.alias("at"), F.explode(F.transform(entries, entry)).alias("e"))
            .groupBy("e.unique_id", "at").agg(F.max("e.failed").alias("failed"), F.first("e.node", ignorenulls=True).alias("node")))
    described = F.struct(F.col("node.test_metadata.name").alias("test_name"), F.col("node.column_name").alias("column_name"),
                         _subject(F.col("node")).alias("subject"))
    tests = seen.groupBy("unique_id").agg(
        F.max_by(described, F.when(F.col("node").isNotNull(), F.col("at"))).alias("d"), F.count("*").alias("n_runs"),
        F.count_if("failed").alias("n_failed"), F.max(F.when(~F.col("failed"), F.col("at"))).alias("last_good"))
    series = (seen.where("failed").select("unique_id", "at").join(tests.select("unique_id", "last_good"), "unique_id")
              .where(F.col("last_good").isNull() | (F.col("at") > F.col("last_good")))
              .groupBy("unique_id").agg(F.count("*").alias("failing_runs"), F.min("at")["generated_at"].alias("failing_since")))
    return tests.join(series, "unique_id", "left").select(
        "unique_id", "d.*", "n_runs", "n_failed", F.coalesce("failing_runs", F.lit(0)).cast("long").alias("failing_runs"), "failing_since")


def tool_calls(name: str) -> Column:
    """How often an event called the tool of that name."""
    calls = F.coalesce(F.col("tool_calls"), F.array().cast("array<struct<name:string>>"))
    return F.size(F.filter(calls, lambda c: c["name"] == F.lit(name)))


def trace_summary(events: DataFrame, sql_tool: str = "run_sql") -> DataFrame:
    """Per trace: question, stop reason, elapsed time, token totals, turns and
    SQL tool calls. Identical event rows count once."""
    ev = events.dropDuplicates()
    is_turn = F.col("event") == "turn"
    is_start = F.col("event") == "run_start"
    is_end = F.col("event") == "run_end"
    return (ev.groupBy("trace_id")
            .agg(F.max_by(F.when(is_start, F.col("question")), F.when(is_start, F.col("ts"))).alias("question"),
                 F.max_by(F.when(is_end, F.col("stop")), F.when(is_end, F.col("ts"))).alias("stop"),
                 F.max_by(F.when(is_end, F.col("elapsed_s")), F.when(is_end, F.col("ts"))).alias("elapsed_s"),
                 F.sum(F.when(is_turn, F.col("input_tokens"))).alias("input_tokens"),
                 F.sum(F.when(is_turn, F.col("output_tokens"))).alias("output_tokens"),
                 F.count_if(is_turn).alias("n_turns"),
                 F.coalesce(F.sum(F.when(is_turn, tool_calls(sql_tool))), F.lit(0)).cast("bigint").alias("sql_calls")))
