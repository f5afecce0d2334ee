"""How prices, risk and the book developed, and what was known of them at the time.

All of it is keyed on the ticker, which has at most one row per calendar day and month of
arrival, so that a ticker's history always fits one row or one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import simple_return
from pricewell.operators.prices import KEY, PAYLOAD, keep_newest
from pricewell.operators.series import by_ticker, daily_returns

#: Sessions that the one-month return looks back.
MONTH_SESSIONS = 21


def returns_as_known(raw: DataFrame) -> DataFrame:
    """Each month end's latest close and one-month return per ticker, as known that evening and as restated since.

    A snapshot is taken on the last day of every month in which a load arrived and knows the loads
    that had arrived by then. ``restated`` tells whether all loads together give other figures.

    The loads are shuffled once, not once per snapshot: every load counts from the month it arrived
    in until a newer load of its ticker-day takes over, and each snapshot picks its rows from the
    ticker's list of such spans.
    """
    arrived = raw.select(*KEY, *PAYLOAD, "ingested_at", F.last_day(F.to_date("ingested_at")).alias("known_from"))
    # Calendar months only, so the list is short whatever the number of loads.
    months = [r.known_from for r in arrived.select("known_from").distinct().collect() if r.known_from is not None]
    versions = keep_newest(arrived, [*KEY, "known_from"]).withColumn(
        "known_until", F.lead("known_from").over(Window.partitionBy(*KEY).orderBy("known_from")))
    by_day = versions.where(F.col("close").isNotNull()).groupBy("ticker").agg(F.reverse(F.array_sort(F.collect_list(
        F.struct("trade_date", "close", "known_from", "known_until")))).alias("days"))
    at = lambda month: F.filter("days", lambda d: (d["known_from"] <= month) & F.coalesce(d["known_until"] > month, F.lit(True)))
    snapshots = by_day.select(
        "ticker", F.filter("days", lambda d: d["known_until"].isNull()).alias("now"),
        F.explode(F.transform(F.array(*[F.lit(m) for m in sorted(months)]).cast("array<date>"),
                              lambda m: F.struct(m.alias("snapshot_date"), F.slice(at(m), 1, MONTH_SESSIONS + 1).alias("known")))).alias("s"))
    close = lambda days, k: F.get(days, k)["close"]
    known, place = F.col("s.known"), F.col("place")
    rows = snapshots.where(F.size(known) > 0).withColumn("as_of_date", known[0]["trade_date"]).withColumn(
        "place", F.array_position(F.transform("now", lambda d: d["trade_date"]), F.col("as_of_date")).cast("int") - 1)
    held = place >= 0
    rows = rows.select(
        F.col("s.snapshot_date").alias("snapshot_date"), "ticker", "as_of_date",
        close(known, F.lit(0)).alias("close_known"),
        simple_return(close(known, F.lit(0)), close(known, F.lit(MONTH_SESSIONS))).alias("ret_1m_known"),
        F.when(held, close(F.col("now"), place)).alias("close_now"),
        F.when(held, simple_return(close(F.col("now"), place), close(F.col("now"), place + MONTH_SESSIONS))).alias("ret_1m_now"))
    same = F.col("close_known").eqNullSafe(F.col("close_now")) & F.col("ret_1m_known").eqNullSafe(F.col("ret_1m_now"))
    return rows.withColumn("restated", ~same)


def rolling_risk(staged: DataFrame, windows: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per ticker and session: volatility over the last sessions, and the returns since month and year began.

    Volatility is the sample standard deviation of the finite daily returns among the last
    ``windows`` rows, NULL with fewer than two. The period returns start from the
    newest close before the month or year; NULL if there is none or it is zero.
    """
    w = by_ticker()
    finite = F.when(~F.isnan("daily_return") & (F.abs("daily_return") < F.lit(float("inf"))), F.col("daily_return"))

    def since(period: str) -> Column:
        """Return since the last close before the current ``period``, which the period's first row has as its previous close."""
        base = F.last(F.when(F.col(f"{period}_begins"), F.col("prev_close")), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, 0))
        return simple_return(F.col("close_price"), base)
    begins = {f"{p}_begins": F.trunc("trade_date", p) > F.lag("trade_date").over(w) for p in ("month", "year")}
    return daily_returns(staged).withColumns(begins).select(
        "ticker", "trade_date",
        *[F.stddev_samp(finite).over(w.rowsBetween(1 - n, 0)).alias(f"vol_{n}") for n in windows],
        since("month").alias("ret_mtd"), since("year").alias("ret_ytd"))


def book_vs_benchmark(staged: DataFrame, instruments: DataFrame, benchmark: str) -> DataFrame:
    """The holdings as one equally weighted book against ``benchmark``, one row per benchmark session but the first.

    A holding counts in a session if it has a close up to the previous session and a newer one since;
    what it did on days without a session, such as weekends, falls to the next one.
    Closes that are not finite or not above zero are left out.
    """
    close = F.col("close_price")
    sound = staged.where((close > 0) & (close < F.lit(float("inf")))).select("ticker", "trade_date", "close_price")
    own = sound.where(F.col("ticker") == benchmark)
    in_order = Window.orderBy("trade_date")  # one ticker's days: bounded by the calendar
    sessions = own.select("trade_date", F.lag("trade_date").over(in_order).alias("previous"),
                          simple_return(close, F.lag("close_price").over(in_order)).alias("benchmark_return"))
    first = own.agg(F.min("trade_date").alias("d")).first()["d"]
    # Every calendar day up to the last session, with the session it counts towards.
    days = sessions.select(F.col("trade_date").alias("session"), F.explode(F.sequence(
        F.coalesce(F.date_add("previous", 1), "trade_date"), "trade_date")).alias("day"))
    held = instruments.where("is_holding").select("ticker").distinct()
    on_day = F.greatest(F.col("trade_date"), F.lit(first).cast("date"))
    by_session = (sound.join(held, "ticker").withColumn("day", on_day).join(F.broadcast(days), "day")
                  .groupBy("ticker", "session").agg(F.max_by("close_price", "trade_date").alias("close_price")))
    before = F.lag("close_price").over(Window.partitionBy("ticker").orderBy("session"))
    book = (by_session.withColumn("ret", simple_return(close, before)).where("ret is not null")
            .groupBy("session").agg(F.count("*").alias("n_holdings"), F.avg("ret").alias("book_return")))
    grown = lambda c: F.product(F.coalesce(F.col(c), F.lit(0.0)) + 1).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (sessions.where("previous is not null").join(book, F.col("trade_date") == F.col("session"), "left")
            .select("trade_date", F.coalesce("n_holdings", F.lit(0)).cast("long").alias("n_holdings"), "book_return", "benchmark_return",
                    grown("book_return").alias("book_growth"), grown("benchmark_return").alias("benchmark_growth")))


def trading_days(raw: DataFrame) -> DataFrame:
    """Per ticker: ``staged_on``, its days with a staged row, and ``hidden_on``, days whose newest load has no close."""
    day = lambda has_close: F.collect_list(F.when(F.col("close").isNotNull() == has_close, F.col("trade_date")))
    return (keep_newest(raw).groupBy("ticker").agg(day(True).alias("staged_on"), day(False).alias("hidden_on"))
            .where(F.size("staged_on") > 0))


def session_gaps(days: DataFrame, instruments: DataFrame) -> DataFrame:
    """Sessions on which a listed ticker should have traded but has no usable bar.

    ``days`` is the result of :func:`trading_days`. A date is a session of an asset class if at least half of the
    members active then, from their first to their last staged day, have a staged row. ``reason`` is
    'no_close' if a load without a close exists for the day, else 'no_load'.
    """
    members = instruments.select("asset_class", "ticker").distinct().join(days, "ticker").withColumns(
        {"first": F.array_min("staged_on"), "last": F.array_max("staged_on")})
    # Changes in the number of active members, and rows present, by class and date.
    change = lambda date, active, present: F.struct(date.alias("trade_date"), F.lit(active).alias("active"), F.lit(present).alias("present"))
    changes = members.select("asset_class", F.explode(F.concat(
        F.array(change(F.col("first"), 1, 0), change(F.date_add("last", 1), -1, 0)),
        F.transform("staged_on", lambda d: change(d, 0, 1)))).alias("c")).select("asset_class", "c.*")
    per_date = changes.groupBy("asset_class", "trade_date").agg(F.sum("active").alias("active"), F.sum("present").alias("present"))
    along = Window.partitionBy("asset_class").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    sessions = (per_date.withColumn("active", F.sum("active").over(along)).where("present > 0 and 2 * present >= active")
                .groupBy("asset_class").agg(F.collect_list("trade_date").alias("sessions")))
    due = F.filter("sessions", lambda d: d.between(F.col("first"), F.col("last")))
    return (members.join(sessions, "asset_class")
            .select("asset_class", "ticker", "hidden_on", F.explode(F.array_except(due, "staged_on")).alias("trade_date"))
            .select("asset_class", "ticker", "trade_date",
                    F.when(F.array_contains("hidden_on", F.col("trade_date")), "no_close").otherwise("no_load").alias("reason")))
