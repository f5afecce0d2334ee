"""Declared schemas of every input and of the built tables. Nothing is inferred."""

from pyspark.sql import types as T

INSTRUMENTS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("is_holding", T.BooleanType()),
    T.StructField("is_benchmark", T.BooleanType()),
])

PRICE_LOADS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# The raw table has the same layout as the loads it is built from.
RAW_PRICES = PRICE_LOADS

FEED_CELLS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("adj_close", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

REPORT_DRAFTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

REPORT_EVIDENCE = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("result", T.StringType()),
])

CLAIM = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("evidence", T.StringType()),
])

CLAIM_VERDICTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("claims", T.ArrayType(CLAIM)),
])

EVAL_CASES = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("expected", T.ArrayType(T.StringType())),
    T.StructField("forbid", T.ArrayType(T.StringType())),
    T.StructField("match", T.StringType()),
])

EVAL_ANSWERS = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("answer", T.StringType()),
])

REPORT_FILES = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

RUN_ARTIFACTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("results_json", T.StringType()),
    T.StructField("manifest_json", T.StringType()),
])

TRACE_EVENTS = T.StructType([
    T.StructField("trace_id", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("turn", T.IntegerType()),
    T.StructField("input_tokens", T.LongType()),
    T.StructField("output_tokens", T.LongType()),
    T.StructField("tool_calls", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("stop", T.StringType()),
    T.StructField("elapsed_s", T.DoubleType()),
])

DESK_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("desk", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("text", T.StringType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

TABLES = {
    "instruments": INSTRUMENTS,
    "price_loads": PRICE_LOADS,
    "settled_instruments": INSTRUMENTS,
    "settled_loads": PRICE_LOADS,
    "feed_cells": FEED_CELLS,
    "report_drafts": REPORT_DRAFTS,
    "report_evidence": REPORT_EVIDENCE,
    "claim_verdicts": CLAIM_VERDICTS,
    "eval_cases": EVAL_CASES,
    "eval_answers": EVAL_ANSWERS,
    "report_files": REPORT_FILES,
    "run_artifacts": RUN_ARTIFACTS,
    "trace_events": TRACE_EVENTS,
    "desk_reports": DESK_REPORTS,
    "desk_evidence": REPORT_EVIDENCE,
    "project_runs": RUN_ARTIFACTS,
    "pages": PAGES,
}

# Staged prices: the raw columns renamed; the fact adds a surrogate key in front.
STAGED_COLUMNS = ["ticker", "trade_date", "open_price", "high_price", "low_price",
                  "close_price", "adj_close_price", "volume", "source", "ingested_at"]
FACT_COLUMNS = ["price_key"] + STAGED_COLUMNS
RAW_COLUMNS = [f.name for f in RAW_PRICES.fields]
