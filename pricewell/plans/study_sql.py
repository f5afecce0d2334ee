"""DuckDB SQL that states what the jobs over the series, the signals and the sessions return; used by the tests."""

from __future__ import annotations

from pricewell.plans.oracle import BEFORE_CUTOFF, DAILY_RETURNS, STAGED_PRICES, staged_from


def _returns(staged: str, name: str) -> str:
    """The daily returns over another staged table, under another name."""
    return (DAILY_RETURNS.replace("returns_dd", name).replace("returns as (", f"{name}_open as (")
            .replace("from returns", f"from {name}_open").replace("from staged", f"from {staged}"))


_SAME = " and ".join([f"n.{c} is not distinct from o.{c}" for c in ("close_price", "prev_close", "daily_return", "ret_5d", "ret_1m", "running_peak", "drawdown_from_peak")]
                     + [f"(n.{c} is not distinct from o.{c} or abs(n.{c} - o.{c}) <= 1e-9 * greatest(abs(n.{c}), abs(o.{c})))" for c in ("ma_5", "ma_20")])

SERIES_REFRESH_SQL = f"""
with {staged_from("staged_all")}, {staged_from("staged_old", BEFORE_CUTOFF)}, {_returns("staged_all", "now")}, {_returns("staged_old", "before")}
select coalesce(n.ticker, o.ticker) as ticker, min(coalesce(n.trade_date, o.trade_date)) as first_date,
       count(*) filter (o.ticker is null) as added, count(*) filter (n.ticker is not null and o.ticker is not null) as changed,
       count(*) filter (n.ticker is null) as removed
from now n full join before o on n.ticker = o.ticker and n.trade_date = o.trade_date
where n.ticker is null or o.ticker is null or not ({_SAME})
group by all"""

USABLE_RETURNS = STAGED_PRICES.replace("price_loads", "settled_loads") + """,
usable as (select * from staged where close_price > 0 and isfinite(close_price))""" + "," + _returns("usable", "moves")

TREND_BACKTEST_SQL = f"""
with {USABLE_RETURNS},
readings as (
  select date_trunc('month', trade_date)::date as month,
         case when round(ma_5, 9) >= round(ma_20, 9) then 'uptrend' else 'downtrend' end as trend_signal,
         lead(close_price, 5) over w / close_price - 1 as n5, lead(close_price, 21) over w / close_price - 1 as n21,
         row_number() over w as session
  from moves window w as (partition by ticker order by trade_date)
)
select month, trend_signal, count(*) as readings, avg(n5) as next_5d, avg(n21) as next_1m,
       avg(case when n5 is null then null when trend_signal = 'uptrend' then (n5 > 0)::int else (n5 < 0)::int end) as hit_5d,
       avg(case when n21 is null then null when trend_signal = 'uptrend' then (n21 > 0)::int else (n21 < 0)::int end) as hit_1m
from readings where session >= 20 group by month, trend_signal"""

RETURN_NEIGHBOURS_SQL = f"""
with {USABLE_RETURNS},
listed as (select ticker, bool_or(is_holding) as holding, bool_or(is_benchmark) as benchmark from settled_instruments group by ticker),
pairs as (
  select h.ticker, c.ticker as neighbour, round(corr(a.daily_return, b.daily_return), 9) as corr, count(*) as shared_days,
         min(a.daily_return) < max(a.daily_return) and min(b.daily_return) < max(b.daily_return) as varies
  from listed h join moves a on a.ticker = h.ticker join moves b on b.trade_date = a.trade_date join listed c on c.ticker = b.ticker
  where h.holding and not c.benchmark and c.ticker <> h.ticker and a.daily_return is not null and b.daily_return is not null
  group by 1, 2
)
select ticker, (row_number() over (partition by ticker order by corr desc, neighbour))::int as rank, neighbour, corr, shared_days
from pairs where varies and shared_days >= 60
qualify rank <= 5"""

QUESTION_SESSIONS_SQL = """
with events as (
  select distinct *, try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ') as moment from trace_events
  where regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
),
traces as (
  select trace_id, min(moment) as s, max(moment) as e, coalesce(sum(input_tokens) filter (event = 'turn'), 0) as input_tokens,
         coalesce(sum(output_tokens) filter (event = 'turn'), 0) as output_tokens,
         coalesce(sum(len(list_filter(tool_calls, lambda c: c.name = 'run_sql'))) filter (event = 'turn'), 0) as sql_calls
  from events where moment is not null group by trace_id
),
marked as (
  select *, max(e) over (order by s, trace_id rows between unbounded preceding and 1 preceding) as ended from traces
),
numbered as (
  select *, sum((ended is null or s >= ended + interval 30 minutes)::int) over (order by s, trace_id) as session from marked
)
select min(s) as session_start, max(e) as session_end, count(*) as questions, sum(input_tokens)::bigint as input_tokens,
       sum(output_tokens)::bigint as output_tokens, sum(sql_calls)::bigint as sql_calls
from numbered group by session"""
