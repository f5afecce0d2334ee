"""Recurring kinds of failure messages over all build runs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.operators.graph import components, rounds
from pricewell.operators.runlogs import failed_results
from pricewell.plans.storage import materialise


def chained(words: np.ndarray, most: int) -> np.ndarray:
    """For each row of a matrix of word codes, the first row it is linked to by chains of rows with at most ``most`` differences.

    A group grows by comparing its members with the rows outside. Outside rows that
    already differ too much in the positions where the whole group agrees are
    skipped at once, so members that differ in a few names cost no pairs.
    """
    first = np.full(len(words), -1)
    for seed in range(len(words)):
        if first[seed] >= 0:
            continue
        first[seed], waiting, agreed, near = seed, [seed], np.ones(words.shape[1], bool), None
        while waiting:
            if near is None:
                outside = np.flatnonzero(first < 0)
                near = outside[(words[outside][:, agreed] != words[seed, agreed]).sum(1) <= most]
            if not len(near):
                break
            hit = (words[near] != words[waiting.pop()]).sum(1) <= most
            found, near = near[hit], near[~hit]
            first[found] = seed
            waiting.extend(found.tolist())
            still = agreed & (words[found] == words[seed]).all(0)
            if (still != agreed).any():
                agreed, near = still, None
    return first


def _links(group: pd.DataFrame) -> pd.DataFrame:
    forms = group["form"].to_numpy()
    words = np.stack([np.unique(column, return_inverse=True)[1] for column in zip(*(f.split(" ") for f in forms))], axis=1)
    return pd.DataFrame({"a": forms[chained(words, words.shape[1] // 4)], "b": forms})


def alike_forms(forms: DataFrame) -> DataFrame:
    """Links between distinct ``form`` texts with equally many words that differ in at most a quarter of them.

    If at most d of n words differ, one of d + 1 stretches of the text agrees wholly. So each form is
    sent to a group for each stretch and its words, and links are searched within groups.
    """
    words = F.split("form", " ")
    size, parts = F.size(words), F.floor(F.size(words) / 4) + 1
    cut = lambda k: F.floor(k * size / parts).cast("int")
    stretch = lambda k: F.struct(size.alias("size"), k.alias("part"), F.xxhash64(F.slice(words, cut(k) + 1, cut(k + 1) - cut(k))).alias("words"))
    routes = forms.where(size >= 4).select("form", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), stretch)).alias("route"))
    shared = routes.groupBy("route").count().where("count > 1").select("route")
    return routes.join(shared, "route").groupBy("route").applyInPandas(_links, "a string, b string").where("a <> b").distinct()


def failure_kinds(runs: DataFrame) -> DataFrame:
    """Failure messages over all runs, grouped into kinds that differ only in names and numbers.

    Words with a digit count as ``*``. Messages are alike if at most a quarter of their words differ, and a kind is
    all messages linked by chains of alike ones; its pattern keeps the words they all share. Equal forms
    are counted first, so the search grows with the number of different forms, not with that of runs.
    """
    words = F.filter(F.split("r.message", r"(?U)\s+"), lambda w: w != "")
    form = F.array_join(F.transform(words, lambda w: F.when(w.rlike(r"(?U)\d"), "*").otherwise(w)), " ")
    with rounds(runs.sparkSession) as keep:
        failed = keep(failed_results(runs).select("run_id", "generated_at", F.col("r.unique_id").alias("node"), form.alias("form")).where("form <> ''"), "failed")
        forms = failed.select("form").distinct()
        kinds = keep(forms.join(components(alike_forms(forms)), F.col("form") == F.col("node"), "left")
                     .select("form", F.coalesce("component_id", "form").alias("kind")), "kinds")
        shared = (kinds.select("kind", F.posexplode(F.split("form", " "))).groupBy("kind", "pos").agg(F.min("col").alias("low"), F.max("col").alias("high"))
                  .select("kind", F.struct("pos", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise("*").alias("word")).alias("w"))
                  .groupBy("kind").agg(F.array_join(F.sort_array(F.collect_list("w"))["word"], " ").alias("pattern")))
        totals = failed.join(kinds, "form").groupBy("kind").agg(
            F.count("*").alias("failures"), F.count_distinct("run_id").alias("runs"), F.count_distinct("node").alias("nodes"),
            F.min("generated_at").alias("first_seen"), F.max("generated_at").alias("last_seen"))
        return materialise(shared.join(totals, "kind").drop("kind"), "failure-kinds")[0]
