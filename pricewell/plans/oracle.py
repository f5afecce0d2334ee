"""DuckDB SQL that states what many of the jobs return.

Each constant is the result of one job written as plain SQL over the input
tables, registered as views under their table names. The test suite runs it
with DuckDB and compares it with the Spark job, so the two are written
independently: SQL here, DataFrame operators in the library.
"""

from __future__ import annotations

import re

NEWEST_LOAD_ORDER = """ingested_at desc nulls last, close desc nulls last, open desc nulls last,
    high desc nulls last, low desc nulls last, adj_close desc nulls last, volume desc nulls last,
    source desc nulls last"""

STAGED_PRICES = f"""
staged as (
  select ticker, trade_date, open as open_price, high as high_price, low as low_price,
         close as close_price, adj_close as adj_close_price, volume, source, ingested_at
  from (select *, row_number() over (partition by ticker, trade_date order by {NEWEST_LOAD_ORDER}) as rn
        from price_loads) t
  where rn = 1 and close is not null
)"""

DAILY_RETURNS = """
returns as (
  select ticker, trade_date, close_price,
         lag(close_price, 1) over w as prev_close,
         close_price / nullif(lag(close_price, 1) over w, 0) - 1 as daily_return,
         close_price / nullif(lag(close_price, 5) over w, 0) - 1 as ret_5d,
         close_price / nullif(lag(close_price, 21) over w, 0) - 1 as ret_1m,
         avg(close_price) over (partition by ticker order by trade_date rows between 4 preceding and current row) as ma_5,
         avg(close_price) over (partition by ticker order by trade_date rows between 19 preceding and current row) as ma_20,
         max(close_price) over (partition by ticker order by trade_date rows between unbounded preceding and current row) as running_peak
  from staged
  window w as (partition by ticker order by trade_date)
),
returns_dd as (
  select *, close_price / nullif(running_peak, 0) - 1 as drawdown_from_peak from returns
)"""

LATEST = """
latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by ticker order by trade_date desc) as rn from returns_dd) t
  where rn = 1
)"""

MOVERS = """
movers as (
  select l.ticker, i.name, i.sector, i.asset_class, l.trade_date as as_of_date, l.close_price,
         l.daily_return as ret_1d, l.ret_5d, l.ret_1m
  from latest l join instruments i on i.ticker = l.ticker
)"""

MOMENTUM = """
vol as (
  select ticker, stddev_samp(daily_return) as vol_daily from returns_dd group by ticker
),
momentum as (
  select l.ticker, i.name, i.sector, i.asset_class, l.trade_date as as_of_date, l.close_price,
         l.ma_5, l.ma_20,
         case when l.ma_5 >= l.ma_20 then 'uptrend' else 'downtrend' end as trend_signal,
         l.drawdown_from_peak, v.vol_daily,
         l.daily_return / nullif(v.vol_daily, 0) as daily_return_z
  from latest l join vol v on v.ticker = l.ticker join instruments i on i.ticker = l.ticker
)"""

def _with(*ctes: str) -> str:
    return "with " + ",".join(ctes)


PRICE_CORE = (STAGED_PRICES, DAILY_RETURNS, LATEST, MOVERS)

STAGED_PRICES_SQL = _with(STAGED_PRICES) + " select * from staged"
DAILY_RETURNS_SQL = _with(STAGED_PRICES, DAILY_RETURNS) + " select * from returns_dd"
LATEST_SNAPSHOT_SQL = _with(STAGED_PRICES, DAILY_RETURNS, LATEST) + " select * from latest"
MOVERS_SQL = _with(*PRICE_CORE) + " select * from movers"
MOMENTUM_SQL = _with(*PRICE_CORE, MOMENTUM) + " select * from momentum"

SECTOR_OVERVIEW_SQL = _with(*PRICE_CORE) + """
select sector, count(*) as n_names, avg(ret_1d) as avg_ret_1d, avg(ret_5d) as avg_ret_5d,
       avg(ret_1m) as avg_ret_1m,
       cast(count(*) filter (where ret_1d > 0) as double) / count(*) as pct_up_1d,
       (select m2.ticker from movers m2 where m2.sector = m.sector and m2.ret_1d is not null
          order by m2.ret_1d desc, m2.ticker limit 1) as top_ticker,
       (select m2.ret_1d from movers m2 where m2.sector = m.sector and m2.ret_1d is not null
          order by m2.ret_1d desc, m2.ticker limit 1) as top_ret_1d,
       (select m2.ticker from movers m2 where m2.sector = m.sector and m2.ret_1d is not null
          order by m2.ret_1d asc, m2.ticker limit 1) as bottom_ticker,
       (select m2.ret_1d from movers m2 where m2.sector = m.sector and m2.ret_1d is not null
          order by m2.ret_1d asc, m2.ticker limit 1) as bottom_ret_1d
from movers m where sector <> 'benchmark' group by sector
"""

PORTFOLIO_BIAS_SQL = _with(STAGED_PRICES, DAILY_RETURNS, LATEST) + """,
bench as (select min(ticker) as b from instruments where is_benchmark),
b as (select r.trade_date, r.daily_return as br from returns_dd r join bench on r.ticker = bench.b),
held as (select distinct ticker from instruments where is_holding),
pairs as (
  select r.ticker, r.daily_return as hr, b.br from returns_dd r
  join held using (ticker) join b on b.trade_date = r.trade_date
),
stats as (
  select ticker,
         regr_sxy(br, hr) / nullif(sqrt(regr_sxx(br, hr) * regr_syy(br, hr)), 0) as corr_to_benchmark,
         count(*) as overlapping_days
  from pairs group by ticker
)
select i.ticker, i.name, s.corr_to_benchmark, s.overlapping_days, l.drawdown_from_peak as current_drawdown
from instruments i join stats s on s.ticker = i.ticker left join latest l on l.ticker = i.ticker
where i.is_holding
"""

VOLATILITY_SQL = _with(STAGED_PRICES, DAILY_RETURNS) + """
select ticker, stddev_samp(daily_return) as vol_daily from returns_dd group by ticker
"""

COVERAGE_SQL = _with(STAGED_PRICES) + """
select count(*) as n_rows, count(distinct ticker) as n_tickers, min(trade_date) as first_date,
       max(trade_date) as last_date from staged
"""

RECENT_SESSIONS_SQL = _with(STAGED_PRICES) + """
select trade_date, cast(row_number() over (order by trade_date desc) as integer) as rank
from (select distinct trade_date from staged where trade_date <= date '2026-12-31') d
qualify rank <= 6
"""

REBASE_SERIES_SQL = _with(STAGED_PRICES) + """,
f as (select ticker, trade_date, close_price,
             first_value(close_price) over (partition by ticker order by trade_date) as first_close
      from staged)
select ticker, trade_date, close_price / first_close * 100 as index_level
from f where first_close <> 0
"""

SECTOR_INDEX_BODY = """,
f as (select ticker, trade_date, close_price,
             first_value(close_price) over (partition by ticker order by trade_date) as first_close
      from staged),
reb as (select ticker, trade_date, close_price / first_close * 100 as index_level from f where first_close <> 0),
idx as (
  select case when i.is_benchmark then 'benchmark' else i.sector end as bucket, r.trade_date,
         avg(r.index_level) as index_level
  from reb r join instruments i on i.ticker = r.ticker group by all
)"""

SECTOR_INDEX_SQL = _with(STAGED_PRICES) + SECTOR_INDEX_BODY + " select * from idx"

SECTOR_INDEX_ALIGNED_SQL = _with(STAGED_PRICES) + SECTOR_INDEX_BODY + """
select b.bucket, d.trade_date, round(idx.index_level, 2) as index_level
from (select distinct bucket from idx) b cross join (select distinct trade_date from idx) d
left join idx on idx.bucket is not distinct from b.bucket and idx.trade_date = d.trade_date
"""

PRICE_HISTORY_SQL = _with(STAGED_PRICES) + """
select s.ticker, s.trade_date, s.close_price, i.name, i.sector, i.is_holding, i.is_benchmark
from staged s join instruments i on i.ticker = s.ticker
"""

DRAWDOWN_HISTORY_SQL = _with(STAGED_PRICES) + """
select trade_date, close_price, running_peak, close_price / nullif(running_peak, 0) - 1 as drawdown_from_peak
from (select trade_date, close_price,
             max(close_price) over (order by trade_date rows between unbounded preceding and current row) as running_peak
      from staged where ticker = (select min(ticker) from instruments where is_benchmark)) t
"""

CHECK_POSITIVE_CLOSE_SQL = _with(STAGED_PRICES) + """
select ticker, trade_date, close_price from staged where close_price <= 0
"""

CHECK_RELATIONSHIPS_SQL = _with(STAGED_PRICES) + """
select ticker || '|' || strftime(trade_date, '%Y-%m-%d') as price_key, ticker, trade_date
from staged s where ticker is not null
  and not exists (select 1 from instruments i where i.ticker = s.ticker)
"""

CHECK_ACCEPTED_VALUES_SQL = """
select 'sector' as column_name, sector as value, count(*) as n_rows from instruments
where sector is not null and sector not in ('tech', 'industrials', 'financials', 'crypto', 'benchmark')
group by sector
union all
select 'asset_class', asset_class, count(*) from instruments
where asset_class is not null and asset_class not in ('crypto', 'equity', 'etf')
group by asset_class
"""

CHECK_NOT_NULL_SQL = _with(STAGED_PRICES) + """
select 'price_loads' as table_name, 'ticker' as column_name, ticker, trade_date from price_loads where ticker is null
union all select 'price_loads', 'trade_date', ticker, trade_date from price_loads where trade_date is null
union all select 'staged', 'ticker', ticker, trade_date from staged where ticker is null
union all select 'staged', 'trade_date', ticker, trade_date from staged where trade_date is null
union all select 'staged', 'close_price', ticker, trade_date from staged where close_price is null
"""

SOURCE_FRESHNESS_SQL = """
select max(ingested_at) as max_ingested_at,
       (epoch_us(timestamp '2027-01-03 00:00:00') - epoch_us(max(ingested_at))) / 3600000000.0 as age_hours,
       case when max(ingested_at) is null
              or (epoch_us(timestamp '2027-01-03 00:00:00') - epoch_us(max(ingested_at))) / 3600000000.0 > 120 then 'error'
            when (epoch_us(timestamp '2027-01-03 00:00:00') - epoch_us(max(ingested_at))) / 3600000000.0 > 48 then 'warn'
            else 'pass' end as status
from price_loads
"""

INSTRUMENTS_LOAD_SQL = "select * from instruments"

TOP_MOVERS_SQL = _with(*PRICE_CORE) + """
select cast(row_number() over (order by ret_1d desc, ticker, name) as integer) as rank,
       ticker, name, sector, ret_1d as value
from movers where ret_1d is not null and sector is distinct from 'benchmark'
qualify rank <= 5
"""

MOVERS_BY_SECTOR_SQL = _with(*PRICE_CORE) + """
select sector,
       cast(row_number() over (partition by sector order by ret_1d desc nulls last, ticker, name) as integer) as rank,
       ticker, name, ret_1d
from movers
"""

DEEPEST_DRAWDOWNS_SQL = _with(*PRICE_CORE, MOMENTUM) + """
select cast(row_number() over (order by drawdown_from_peak, ticker, name) as integer) as rank,
       ticker, name, drawdown_from_peak
from momentum where drawdown_from_peak is not null
qualify rank <= 5
"""

UNUSUAL_MOVES_SQL = _with(*PRICE_CORE, MOMENTUM) + """
select cast(row_number() over (order by abs(daily_return_z) desc, ticker, name) as integer) as rank,
       ticker, name, daily_return_z, trend_signal
from momentum where daily_return_z is not null
qualify rank <= 6
"""

UPTREND_SCREEN_SQL = _with(*PRICE_CORE, MOMENTUM) + """
select cast(row_number() over (order by close_price / nullif(ma_20, 0) desc nulls last, ticker, name) as integer) as rank,
       ticker, close_price / nullif(ma_20, 0) as stretch, drawdown_from_peak
from momentum where trend_signal = 'uptrend'
qualify rank <= 8
"""

ASSET_CLASS_ASOF_SQL = _with(*PRICE_CORE) + """
select asset_class, false as is_total, count(*) as n_names, min(as_of_date) as first_asof,
       max(as_of_date) as last_asof
from movers group by asset_class
union all
select null, true, count(*), min(as_of_date), max(as_of_date) from movers
"""

TICKER_BOARD_SQL = _with(*PRICE_CORE, MOMENTUM) + """
select m.*, k.trend_signal, k.daily_return_z, k.drawdown_from_peak
from movers m left join (select distinct ticker, trend_signal, daily_return_z, drawdown_from_peak from momentum) k
  on k.ticker = m.ticker
"""

SNAPSHOT_CLOSE_LOOKUP_SQL = _with(STAGED_PRICES, DAILY_RETURNS, LATEST, MOVERS) + """,
top as (
  select ticker, as_of_date, ret_5d,
         cast(row_number() over (order by ret_5d desc nulls last, ticker) as integer) as rank
  from (select distinct ticker, as_of_date, ret_5d from movers) d
  qualify rank <= 5
)
select t.rank, t.ticker, s.trade_date, t.ret_5d, s.close_price, s.volume
from top t join staged s on s.ticker = t.ticker and s.trade_date = t.as_of_date
"""

BARS_REJECTED_SQL = r"""
select ticker, count(*) as rejected from feed_cells
where not coalesce(regexp_full_match(trim(close, ' \t\n\r'),
        '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)'), false)
group by ticker
"""

RUN_SUMMARY_SQL = """
with parsed as (
  select run_id,
         case when json_valid(results_json) and trim(results_json) like '{%' then results_json end as r
  from run_artifacts
),
statuses as (
  select run_id, r, lower(coalesce(unnest(coalesce(json_extract_string(r, '$.results[*].status'), [])), '')) as status
  from parsed
)
select p.run_id,
       coalesce(sum(case when s.status in ('fail', 'error', 'runtime error') then 1 else 0 end), 0) as n_failures,
       coalesce(sum(case when s.status = 'warn' then 1 else 0 end), 0) as n_warnings,
       case when p.r is null then 'no_run_results'
            when coalesce(sum(case when s.status in ('fail', 'error', 'runtime error') then 1 else 0 end), 0) > 0
              then 'failures_found' else 'clean' end as outcome
from parsed p left join statuses s on s.run_id = p.run_id
group by p.run_id, p.r
"""

TRACE_SUMMARY_SQL = """
with ev as (select distinct * from trace_events)
select trace_id,
       arg_max(question, ts) filter (where event = 'run_start') as question,
       arg_max(stop, ts) filter (where event = 'run_end') as stop,
       arg_max(elapsed_s, ts) filter (where event = 'run_end') as elapsed_s,
       sum(input_tokens) filter (where event = 'turn') as input_tokens,
       sum(output_tokens) filter (where event = 'turn') as output_tokens,
       count(*) filter (where event = 'turn') as n_turns,
       coalesce(sum(len(list_filter(coalesce(tool_calls, []), lambda c: c.name = 'run_sql'))) filter (where event = 'turn'), 0) as sql_calls
from ev group by trace_id
"""


def staged_from(name: str, where: str = "true") -> str:
    """A staged-prices CTE called ``name`` over the loads matching ``where``."""
    return f"""
{name} as (
  select ticker, trade_date, open as open_price, high as high_price, low as low_price,
         close as close_price, adj_close as adj_close_price, volume, source, ingested_at
  from (select *, row_number() over (partition by ticker, trade_date order by {NEWEST_LOAD_ORDER}) as rn
        from price_loads where {where}) t
  where rn = 1 and close is not null
)"""


def newest_raw(name: str, where: str) -> str:
    """The newest load per key among the loads matching ``where``, NULL closes kept."""
    return f"""
{name} as (
  select * exclude (rn)
  from (select *, row_number() over (partition by ticker, trade_date order by {NEWEST_LOAD_ORDER}) as rn
        from price_loads where {where}) t
  where rn = 1
)"""


BEFORE_CUTOFF = "ingested_at < timestamp '2026-07-01 00:00:00'"
SINCE_CUTOFF = "ingested_at >= timestamp '2026-07-01 00:00:00'"
PRICE_KEY = "ticker || '|' || strftime(trade_date, '%Y-%m-%d')"

MERGED_FACT = f""",
cut as (select coalesce(cast(max(trade_date) - interval 30 day as date), date '1900-01-01') as c from staged_old),
slice as (select s.* from staged_all s, cut where s.trade_date >= cut.c),
merged as (
  select {PRICE_KEY} as price_key, * from slice
  union all
  select {PRICE_KEY} as price_key, * from staged_old o
  where not exists (select 1 from slice s where s.ticker = o.ticker and s.trade_date = o.trade_date)
)"""

LOOKBACK_SLICE_SQL = _with(staged_from("staged_all"), staged_from("staged_old", BEFORE_CUTOFF)) + """,
cut as (select coalesce(cast(max(trade_date) - interval 30 day as date), date '1900-01-01') as c from staged_old)
select s.* from staged_all s, cut where s.trade_date >= cut.c
"""

FACT_INCREMENTAL_MERGE_SQL = (_with(staged_from("staged_all"), staged_from("staged_old", BEFORE_CUTOFF))
                              + MERGED_FACT + " select * from merged")

CHECK_COMPLETENESS_SQL = (_with(staged_from("staged_all"), staged_from("staged_old", BEFORE_CUTOFF)) + MERGED_FACT
                          + """ select ticker, trade_date from staged_all s
where not exists (select 1 from merged m where m.ticker = s.ticker and m.trade_date = s.trade_date)""")

LATE_CORRECTION_AUDIT_SQL = (_with(staged_from("staged_all"), staged_from("staged_old", BEFORE_CUTOFF)) + MERGED_FACT
                             + """ select * from (
  select s.ticker, s.trade_date,
         case when m.price_key is null then 'missing'
              when s.open_price is distinct from m.open_price or s.high_price is distinct from m.high_price
                or s.low_price is distinct from m.low_price or s.close_price is distinct from m.close_price
                or s.adj_close_price is distinct from m.adj_close_price or s.volume is distinct from m.volume
                or s.source is distinct from m.source then 'stale' end as issue,
         s.close_price as staged_close, m.close_price as fact_close
  from staged_all s left join merged m on m.ticker = s.ticker and m.trade_date = s.trade_date) t
where issue is not null""")

# Per ticker totals of the late corrections above.
BACKFILL_IMPACT_SQL = ("with corrections as (" + LATE_CORRECTION_AUDIT_SQL + """)
select ticker, count(*) filter (where issue = 'missing') as n_missing,
       count(*) filter (where issue = 'stale') as n_stale,
       min(trade_date) as first_date, max(trade_date) as last_date
from corrections group by ticker""")

PRICE_FACT_BUILD_SQL = _with(STAGED_PRICES) + f" select {PRICE_KEY} as price_key, * from staged"

RAW_UPSERT_SQL = _with(newest_raw("target", BEFORE_CUTOFF), newest_raw("batch", SINCE_CUTOFF)) + """
select * from batch
union all
select * from target t
where not exists (select 1 from batch b where b.ticker = t.ticker and b.trade_date = t.trade_date)
"""

FEED_NUMBER = r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)"


def _cell(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    v = f"(case when regexp_full_match({t}, '{FEED_NUMBER}') then try_cast({t} as double) end)"
    return f"(case when not isnan({v}) then {v} end)"


SANITIZED_FEED = f"""
sanitized as (
  select ticker, trade_date,
         coalesce({_cell('open')}, {_cell('close')}) as open,
         coalesce({_cell('high')}, {_cell('close')}) as high,
         coalesce({_cell('low')}, {_cell('close')}) as low,
         {_cell('close')} as close,
         coalesce({_cell('adj_close')}, {_cell('close')}) as adj_close,
         coalesce(try_cast(trunc({_cell('volume')}) as bigint), 0) as volume,
         'vendor_feed' as source, landed_at as ingested_at
  from feed_cells
)"""

BARS_SANITIZE_SQL = _with(SANITIZED_FEED) + " select * from sanitized where close is not null"

FEED_INGEST_BATCH_SQL = _with(SANITIZED_FEED) + """
select * exclude (rn) from (
  select *, row_number() over (partition by ticker, trade_date order by ingested_at desc nulls last,
         close desc nulls last, open desc nulls last, high desc nulls last, low desc nulls last,
         adj_close desc nulls last, volume desc nulls last) as rn
  from sanitized where close is not null) t
where rn = 1
"""

SECTOR_RANKING_SQL = f"""
select cast(row_number() over (order by avg_ret_1d desc nulls last, sector) as integer) as rank,
       sector, avg_ret_1d as value
from ({SECTOR_OVERVIEW_SQL}) so
"""

MOVERS_PERCENT_VIEW_SQL = _with(*PRICE_CORE) + """
select ticker, name, sector, as_of_date, close_price, round(ret_1d * 100, 2) as ret_1d_pct,
       round(ret_5d * 100, 2) as ret_5d_pct, round(ret_1m * 100, 2) as ret_1m_pct
from movers
"""

MOVER_CONTEXT_SQL = _with(*PRICE_CORE, MOMENTUM) + f"""
select k.ticker, k.sector, m.ret_1d, k.daily_return_z, so.avg_ret_1d as sector_avg_ret_1d,
       so.pct_up_1d as sector_pct_up_1d, m.ret_1d - so.avg_ret_1d as vs_sector, k.trend_signal,
       coalesce(abs(k.daily_return_z) > 2, false) as unusual
from momentum k
left join (select distinct ticker, ret_1d from movers) m on m.ticker = k.ticker
left join ({SECTOR_OVERVIEW_SQL}) so on so.sector = k.sector
where k.sector <> 'benchmark'
"""

CHECK_UNIQUE_SQL = _with(*PRICE_CORE, MOMENTUM) + f"""
select 'instruments' as table_name, 'ticker' as column_name, ticker as key_value, count(*) as n_rows
from instruments where ticker is not null group by ticker having count(*) > 1
union all select 'fact', 'price_key', {PRICE_KEY}, count(*) from staged
  where {PRICE_KEY} is not null group by 3 having count(*) > 1
union all select 'latest', 'ticker', ticker, count(*) from latest where ticker is not null group by ticker having count(*) > 1
union all select 'movers', 'ticker', ticker, count(*) from movers where ticker is not null group by ticker having count(*) > 1
union all select 'momentum', 'ticker', ticker, count(*) from momentum where ticker is not null group by ticker having count(*) > 1
union all select 'portfolio_bias', 'ticker', ticker, count(*) from ({PORTFOLIO_BIAS_SQL}) pb
  where ticker is not null group by ticker having count(*) > 1
union all select 'sector_overview', 'sector', sector, count(*) from ({SECTOR_OVERVIEW_SQL}) so
  where sector is not null group by sector having count(*) > 1
"""

GRADED_ANSWERS = r"""
norm as (
  select a.case_id, a.attempt, a.answer, c.expected, c.forbid, c.match,
         regexp_replace(lower(a.answer), '[,\s*_`]', '', 'g') as na
  from eval_answers a join eval_cases c on c.case_id = a.case_id
),
graded as (
  select case_id, attempt, match,
         case when match = 'date' then
                case when len(expected) = 0 or len(list_filter(
                       [expected[1],
                        ['january','february','march','april','may','june','july','august','september',
                         'october','november','december'][try_cast(split_part(expected[1], '-', 2) as integer)]
                          || ' ' || cast(try_cast(split_part(expected[1], '-', 3) as integer) as varchar) || ', '
                          || split_part(expected[1], '-', 1),
                        ['january','february','march','april','may','june','july','august','september',
                         'october','november','december'][try_cast(split_part(expected[1], '-', 2) as integer)]
                          || ' ' || cast(try_cast(split_part(expected[1], '-', 3) as integer) as varchar) || ' '
                          || split_part(expected[1], '-', 1),
                        cast(try_cast(split_part(expected[1], '-', 3) as integer) as varchar) || ' '
                          || ['january','february','march','april','may','june','july','august','september',
                              'october','november','december'][try_cast(split_part(expected[1], '-', 2) as integer)]
                          || ' ' || split_part(expected[1], '-', 1)],
                       lambda v: coalesce(contains(na, regexp_replace(lower(v), '[,\s*_`]', '', 'g')), false))) > 0
                then []::varchar[] else expected end
              else list_filter(expected, lambda e: not contains(na, regexp_replace(lower(e), '[,\s*_`]', '', 'g'))) end
           as missing,
         list_filter(forbid, lambda f: contains(na, regexp_replace(lower(f), '[,\s*_`]', '', 'g'))) as present
  from norm
)"""

ANSWERS_GRADE_SQL = _with(GRADED_ANSWERS) + """
select case_id, attempt, len(missing) = 0 and len(present) = 0 as passed, missing, present from graded
"""

EVAL_SCOREBOARD_SQL = _with(GRADED_ANSWERS) + """,
g as (select match, len(missing) = 0 and len(present) = 0 as passed from graded),
kinds as (select distinct match from eval_cases)
select k.match, count(g.match) as n_answers, count(g.match) filter (where g.passed) as n_passed,
       count(g.match) filter (where not g.passed) as n_failed,
       cast(count(g.match) filter (where g.passed) as double) / nullif(count(g.match), 0) as pass_rate
from kinds k left join g on g.match = k.match group by k.match
union all
select 'all', count(*), count(*) filter (where passed), count(*) filter (where not passed),
       cast(count(*) filter (where passed) as double) / nullif(count(*), 0)
from g
"""

MORE_SQL = {
    "lookback_slice": LOOKBACK_SLICE_SQL,
    "fact_incremental_merge": FACT_INCREMENTAL_MERGE_SQL,
    "check_completeness": CHECK_COMPLETENESS_SQL,
    "late_correction_audit": LATE_CORRECTION_AUDIT_SQL,
    "backfill_impact": BACKFILL_IMPACT_SQL,
    "price_fact_build": PRICE_FACT_BUILD_SQL,
    "raw_upsert": RAW_UPSERT_SQL,
    "bars_sanitize": BARS_SANITIZE_SQL,
    "feed_ingest_batch": FEED_INGEST_BATCH_SQL,
    "sector_ranking": SECTOR_RANKING_SQL,
    "movers_percent_view": MOVERS_PERCENT_VIEW_SQL,
    "mover_context": MOVER_CONTEXT_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "answers_grade": ANSWERS_GRADE_SQL,
    "eval_scoreboard": EVAL_SCOREBOARD_SQL,
}


LOAD_LATENCY_SQL = """
with l as (select source, datediff('day', trade_date, cast(ingested_at as date)) as d from price_loads)
select source, false as is_total, count(*) as n_loads, count(*) filter (where d <= 1) as n_within_1d,
       count(*) filter (where d <= 30) as n_within_lookback, count(*) filter (where d > 30) as n_beyond_lookback,
       cast(max(d) as integer) as max_delay_days
from l group by source
union all
select null, true, count(*), count(*) filter (where d <= 1), count(*) filter (where d <= 30),
       count(*) filter (where d > 30), cast(max(d) as integer)
from l
"""

STALE_LISTINGS_SQL = _with(STAGED_PRICES) + """,
last as (select ticker, max(trade_date) as last_date from staged group by ticker),
x as (
  select i.ticker, i.name, l.last_date,
         cast(datediff('day', l.last_date, (select max(trade_date) from staged)) as integer) as days_behind
  from instruments i left join last l on l.ticker = i.ticker
)
select *, case when last_date is null then 'no_prices' else 'stale' end as status
from x where last_date is null or days_behind > 7
"""

FEED_QUALITY_SQL = _with(SANITIZED_FEED) + """
select file_name, count(*) as n_rows,
       count(*) filter (where not regexp_full_match(regexp_replace(close, '^\\s+|\\s+$', '', 'g'), '""" + FEED_NUMBER + """')
                          or close is null
                          or isnan(try_cast(regexp_replace(close, '^\\s+|\\s+$', '', 'g') as double))) as n_rejected,
       count(distinct (ticker, trade_date)) as n_ticker_days,
       count(*) - (select count(*) from (select distinct * from feed_cells f2 where f2.file_name is not distinct from f.file_name)) as n_repeated,
       min(trade_date) as first_date, max(trade_date) as last_date, min(landed_at) as landed_at
from feed_cells f group by file_name
"""

MORE_SQL.update({
    "load_latency": LOAD_LATENCY_SQL,
    "stale_listings": STALE_LISTINGS_SQL,
    "feed_quality": FEED_QUALITY_SQL,
})


# Dash entities, then the parenthetical and tight dashes, as the audit rewrites them.
_DASH_ENTITIES = [("&mdash;", "\u2014"), ("&#8212;", "\u2014"), ("&#x2014;", "\u2014"),
                  ("&ndash;", "\u2013"), ("&#8211;", "\u2013"), ("&#x2013;", "\u2013"),
                  ("&minus;", "\u2212"), ("&#8722;", "\u2212")]
_FORMS = ["\u2014", "\u2015", "\u2013", "\u2012", "\u2212"] + [e for e, _ in _DASH_ENTITIES]


def _replaced(col: str) -> str:
    out = col
    for entity, char in _DASH_ENTITIES:
        out = f"replace({out}, '{entity}', '{char}')"
    return out


TEXT_NORMALIZE_SQL = f"""
select report_id,
       translate(regexp_replace({_replaced('text')}, '[ \\t]*[\u2014\u2015][ \\t]*', ' - ', 'g'),
                 '\u2013\u2012\u2212', '---') as text,
       list_sort(list_filter([{", ".join("'" + f + "'" for f in _FORMS)}], lambda f: contains(text, f))) as forms
from (select distinct report_id, text from report_drafts) d
"""

RUN_FAILURES_SQL = """
with parsed as (
  select run_id,
         case when json_valid(results_json) and json_type(results_json) = 'OBJECT' then results_json end as r,
         case when json_valid(manifest_json) and json_type(manifest_json) = 'OBJECT' then manifest_json end as m
  from run_artifacts
),
res as (
  select run_id, m, unnest(coalesce(from_json(json_extract(r, '$.results'),
      '[{"unique_id":"VARCHAR","status":"VARCHAR","failures":"BIGINT","message":"VARCHAR","compiled_code":"VARCHAR"}]'), [])) as x
  from parsed where r is not null
),
nodes as (
  select run_id, x, json_extract(m, '/nodes/' || x.unique_id) as node from res
  where lower(x.status) in ('fail', 'error', 'runtime error')
)
select run_id, x.unique_id as unique_id, lower(x.status) as status,
       coalesce(nullif(json_extract_string(node, '$.name'), ''), x.unique_id) as name,
       coalesce(json_extract_string(node, '$.resource_type'), 'unknown') as resource_type,
       json_extract_string(node, '$.original_file_path') as original_file_path,
       case when coalesce(json_extract_string(node, '$.resource_type'), 'unknown') = 'test'
            then coalesce(nullif(json_extract_string(node, '$.attached_node'), ''),
                          json_extract_string(node, '$.depends_on.nodes[0]')) end as subject,
       x.failures as failures, x.message as message, left(x.compiled_code, 6000) as compiled_code,
       coalesce(greatest(length(x.compiled_code) - 6000, 0), 0) as code_cut
from nodes
"""

_PROFILE_COLUMNS = {
    "price_loads": "ticker, trade_date, open, high, low, close, adj_close, volume, source, ingested_at",
    "instruments": "ticker, name, sector, asset_class, is_holding, is_benchmark",
    "staged": "ticker, trade_date, open_price, high_price, low_price, close_price, adj_close_price, volume, source, ingested_at",
    "fact": "price_key, ticker, trade_date, open_price, high_price, low_price, close_price, adj_close_price, volume, source, ingested_at",
    "returns": "ticker, trade_date, close_price, prev_close, daily_return, ret_5d, ret_1m, ma_5, ma_20, running_peak, drawdown_from_peak",
    "movers": "ticker, name, sector, asset_class, as_of_date, close_price, ret_1d, ret_5d, ret_1m",
    "momentum": "ticker, name, sector, asset_class, as_of_date, close_price, ma_5, ma_20, trend_signal, drawdown_from_peak, vol_daily, daily_return_z",
    "portfolio_bias": "ticker, name, corr_to_benchmark, overlapping_days, current_drawdown",
    "sector_overview": "sector, n_names, avg_ret_1d, avg_ret_5d, avg_ret_1m, pct_up_1d, top_ticker, top_ret_1d, bottom_ticker, bottom_ret_1d",
}
TABLE_PROFILE_SQL = _with(*PRICE_CORE, MOMENTUM) + f"""
select 'price_loads' as table_name, 'source' as kind, (select count(*) from price_loads) as n_rows,
       '{_PROFILE_COLUMNS["price_loads"]}' as columns
union all select 'instruments', 'source', (select count(*) from instruments), '{_PROFILE_COLUMNS["instruments"]}'
union all select 'staged', 'table', (select count(*) from staged), '{_PROFILE_COLUMNS["staged"]}'
union all select 'fact', 'table', (select count(*) from staged), '{_PROFILE_COLUMNS["fact"]}'
union all select 'returns', 'table', (select count(*) from returns_dd), '{_PROFILE_COLUMNS["returns"]}'
union all select 'movers', 'table', (select count(*) from movers), '{_PROFILE_COLUMNS["movers"]}'
union all select 'momentum', 'table', (select count(*) from momentum), '{_PROFILE_COLUMNS["momentum"]}'
union all select 'portfolio_bias', 'table', (select count(*) from ({PORTFOLIO_BIAS_SQL}) pb), '{_PROFILE_COLUMNS["portfolio_bias"]}'
union all select 'sector_overview', 'table', (select count(*) from ({SECTOR_OVERVIEW_SQL}) so), '{_PROFILE_COLUMNS["sector_overview"]}'
"""

MORE_SQL.update({
    "text_normalize": TEXT_NORMALIZE_SQL,
    "run_failures": RUN_FAILURES_SQL,
    "table_profile": TABLE_PROFILE_SQL,
})


def _count(sql: str, where: str = "true") -> str:
    return f"(select count(*) from ({sql}) q where {where})"


def _status(n: str) -> str:
    return f"case when {n} = 0 then 'pass' else 'fail' end"


def _quality_report_sql() -> str:
    rows = []
    for table, col in [("price_loads", "ticker"), ("price_loads", "trade_date"), ("staged", "ticker"),
                       ("staged", "trade_date"), ("staged", "close_price")]:
        rows.append((f"not_null:{table}.{col}",
                     _count(CHECK_NOT_NULL_SQL, f"table_name = '{table}' and column_name = '{col}'")))
    for table, col in [("instruments", "ticker"), ("fact", "price_key"), ("latest", "ticker"), ("movers", "ticker"),
                       ("momentum", "ticker"), ("portfolio_bias", "ticker"), ("sector_overview", "sector")]:
        rows.append((f"unique:{table}.{col}",
                     _count(CHECK_UNIQUE_SQL, f"table_name = '{table}' and column_name = '{col}'")))
    for col in ["sector", "asset_class"]:
        rows.append((f"accepted_values:instruments.{col}", _count(CHECK_ACCEPTED_VALUES_SQL, f"column_name = '{col}'")))
    rows.append(("relationships:fact.ticker", _count(CHECK_RELATIONSHIPS_SQL)))
    rows.append(("positive_close", _count(CHECK_POSITIVE_CLOSE_SQL)))
    rows.append(("completeness", _count(CHECK_COMPLETENESS_SQL)))
    parts = [f"select '{name}' as check_name, {_status(n)} as status, {n} as failures" for name, n in rows]
    parts.append(f"select 'freshness', status, case when status = 'pass' then 0 else 1 end from ({SOURCE_FRESHNESS_SQL}) f")
    return "\nunion all\n".join(parts)


QUALITY_REPORT_SQL = _quality_report_sql()

HEADLINE_METRICS_SQL = _with(*PRICE_CORE, MOMENTUM) + f""",
pb as ({PORTFOLIO_BIAS_SQL}),
so as ({SECTOR_OVERVIEW_SQL}),
top as (select ticker, ret_1d from movers where ret_1d is not null order by ret_1d desc, ticker limit 1)
select 'top_ticker_1d' as metric, (select ticker from top) as value
union all select 'top_ret_1d', (select cast(round(ret_1d, 4) as varchar) from top)
union all select 'n_tickers', cast((select count(distinct ticker) from staged) as varchar)
union all select 'first_date', (select strftime(min(trade_date), '%Y-%m-%d') from staged)
union all select 'n_sectors', cast((select count(distinct sector) from so) as varchar)
union all select 'best_sector_1d', (select sector from so where avg_ret_1d is not null order by avg_ret_1d desc, sector limit 1)
union all select 'n_holdings', cast((select count(*) from pb) as varchar)
union all select 'most_correlated_holding',
  (select ticker from pb where corr_to_benchmark is not null order by corr_to_benchmark desc, ticker limit 1)
union all select 'n_uptrend', cast((select count(*) from momentum where trend_signal = 'uptrend') as varchar)
union all select 'benchmark_last_date', (select strftime(max(trade_date), '%Y-%m-%d') from staged
  where ticker = (select min(ticker) from instruments where is_benchmark))
"""

MORE_SQL.update({
    "quality_report": QUALITY_REPORT_SQL,
    "headline_metrics": HEADLINE_METRICS_SQL,
})


def _marts_refresh_sql() -> str:
    fact_ok = (f"({_count(CHECK_NOT_NULL_SQL, "table_name = 'staged'")} = 0 "
               f"and {_count(CHECK_POSITIVE_CLOSE_SQL)} = 0)")
    dims_ok = (f"({_count(CHECK_UNIQUE_SQL, "table_name = 'instruments'")} = 0 "
               f"and {_count(CHECK_ACCEPTED_VALUES_SQL)} = 0)")
    # On a first run the fact is the staged rows with their key, so its key is
    # unique exactly when the staged keys are, and nothing is missing from it.
    returns_ok = (f"({fact_ok} and {_count(CHECK_UNIQUE_SQL, "table_name = 'fact'")} = 0 "
                  f"and {_count(CHECK_RELATIONSHIPS_SQL)} = 0)")
    marts_ok = f"({returns_ok} and {dims_ok})"
    counts = {
        "staged": _count(STAGED_PRICES_SQL),
        "fact": _count(STAGED_PRICES_SQL),
        "returns": _count(STAGED_PRICES_SQL),
        "movers": _count(MOVERS_SQL),
        "momentum": _count(MOMENTUM_SQL),
        "portfolio_bias": _count(PORTFOLIO_BIAS_SQL),
        "sector_overview": _count(SECTOR_OVERVIEW_SQL),
    }
    gates = {"staged": "true", "fact": fact_ok, "returns": returns_ok, "movers": marts_ok,
             "momentum": marts_ok, "portfolio_bias": marts_ok, "sector_overview": marts_ok}
    parts = [f"select '{n}' as node, case when {g} then 'success' else 'skipped' end as status, "
             f"case when {g} then {counts[n]} end as row_count" for n, g in gates.items()]
    # The build reads tables of its own in place of the raw loads and the instrument list.
    return re.sub(r"\b(price_loads|instruments)\b", lambda m: {"price_loads": "settled_loads"}.get(m[0], "settled_instruments"),
                  "\nunion all\n".join(parts))


MARTS_REFRESH_SQL = _marts_refresh_sql()


def _evidence_extract_sql() -> str:
    from pricewell.functions.columns import _unicode_digit_tables
    src, dst = _unicode_digit_tables()
    return f"""
select distinct report_id, 'number' as kind,
       abs(cast(translate(m, '{src}', '{dst}') as double)) as num, cast(null as varchar) as date
from (select report_id, unnest(regexp_extract_all(replace(result, ',', ''), '-?\\p{{Nd}}+(?:\\.\\p{{Nd}}+)?')) as m
      from report_evidence) n
union
select distinct report_id, 'date', cast(null as double), d
from (select report_id, unnest(regexp_extract_all(result, '\\b\\p{{Nd}}{{4}}-\\p{{Nd}}{{2}}-\\p{{Nd}}{{2}}\\b')) as d
      from report_evidence) t
"""


EVIDENCE_EXTRACT_SQL = _evidence_extract_sql()

MORE_SQL.update({
    "marts_refresh": MARTS_REFRESH_SQL,
    "evidence_extract": EVIDENCE_EXTRACT_SQL,
})


ROLLING_RISK_SQL = _with(STAGED_PRICES, DAILY_RETURNS) + """,
r as (select ticker, trade_date, close_price, case when isfinite(daily_return) then daily_return end as ret from returns)
select ticker, trade_date,
       stddev_samp(ret) over (partition by ticker order by trade_date rows between 29 preceding and current row) as vol_30,
       stddev_samp(ret) over (partition by ticker order by trade_date rows between 59 preceding and current row) as vol_60,
       stddev_samp(ret) over (partition by ticker order by trade_date rows between 89 preceding and current row) as vol_90,
       close_price / nullif(m.close_then, 0) - 1 as ret_mtd, close_price / nullif(y.close_then, 0) - 1 as ret_ytd
from r
asof left join (select ticker as t, trade_date as d, close_price as close_then from staged) m
  on m.t = r.ticker and m.d < date_trunc('month', r.trade_date)
asof left join (select ticker as t, trade_date as d, close_price as close_then from staged) y
  on y.t = r.ticker and y.d < date_trunc('year', r.trade_date)
"""

BOOK_VS_BENCHMARK_SQL = _with(STAGED_PRICES) + """,
c as (select ticker, trade_date, close_price from staged where close_price > 0 and isfinite(close_price)),
s as (select trade_date, lag(trade_date) over (order by trade_date) as previous,
             close_price / lag(close_price) over (order by trade_date) - 1 as benchmark_return
      from c where ticker = (select min(ticker) from instruments where is_benchmark)),
h as (select distinct ticker from instruments where is_holding),
g as (select s.trade_date, s.previous, s.benchmark_return, h.ticker from s cross join h where previous is not null),
r as (select g.trade_date, now.close_price / before.close_price - 1 as ret
      from g asof join c now on now.ticker = g.ticker and now.trade_date <= g.trade_date
             asof join c before on before.ticker = g.ticker and before.trade_date <= g.previous
      where now.trade_date > g.previous),
b as (select trade_date, count(*) as n, avg(ret) as book_return from r group by trade_date)
select s.trade_date, coalesce(n, 0) as n_holdings, book_return, benchmark_return,
       product(1 + coalesce(book_return, 0)) over (order by s.trade_date) as book_growth,
       product(1 + coalesce(benchmark_return, 0)) over (order by s.trade_date) as benchmark_growth
from s left join b using (trade_date) where previous is not null
"""

SESSION_GAPS_SQL = _with(STAGED_PRICES) + """,
m as (select asset_class, ticker, min(trade_date) as first, max(trade_date) as last
      from (select distinct asset_class, ticker from instruments) i join staged using (ticker) group by all),
d as (select distinct asset_class, trade_date from m join staged using (ticker)),
due as (select m.asset_class, m.ticker, d.trade_date, s.ticker is not null as present
        from d join m on m.asset_class = d.asset_class and d.trade_date between m.first and m.last
        left join staged s on s.ticker = m.ticker and s.trade_date = d.trade_date)
select asset_class, ticker, trade_date,
       case when exists (select 1 from price_loads l where l.ticker = q.ticker and l.trade_date = q.trade_date)
            then 'no_close' else 'no_load' end as reason
from (select *, avg(present::int) over (partition by asset_class, trade_date) as share from due) q
where share >= 0.5 and not present
"""

RETURNS_AS_KNOWN_SQL = f"""
with snapshots as (select distinct last_day(ingested_at::date) as snapshot_date from price_loads),
known as (
  select snapshot_date, ticker, trade_date, close, 
         row_number() over (partition by snapshot_date, ticker, trade_date order by {NEWEST_LOAD_ORDER}) as rn
  from snapshots join price_loads on ingested_at < snapshot_date + interval 1 day),
r as (
  select snapshot_date, ticker, trade_date, close, close / nullif(lag(close, 21) over w, 0) - 1 as ret_1m
  from known where rn = 1 and close is not null
  window w as (partition by snapshot_date, ticker order by trade_date)),
today as (select * from r where snapshot_date = (select max(snapshot_date) from snapshots))
select r.snapshot_date, r.ticker, r.trade_date as as_of_date, r.close as close_known, r.ret_1m as ret_1m_known,
       t.close as close_now, t.ret_1m as ret_1m_now,
       r.close is distinct from t.close or r.ret_1m is distinct from t.ret_1m as restated
from (select * from r qualify row_number() over (partition by snapshot_date, ticker order by trade_date desc) = 1) r
left join today t on t.ticker = r.ticker and t.trade_date = r.trade_date
"""

MORE_SQL.update({
    "rolling_risk": ROLLING_RISK_SQL,
    "book_vs_benchmark": BOOK_VS_BENCHMARK_SQL,
    "session_gaps": SESSION_GAPS_SQL,
    "returns_as_known": RETURNS_AS_KNOWN_SQL,
})


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for the jobs whose result SQL states exactly."""
    return {
        "prices_stage": STAGED_PRICES_SQL,
        "daily_returns": DAILY_RETURNS_SQL,
        "latest_snapshot": LATEST_SNAPSHOT_SQL,
        "movers": MOVERS_SQL,
        "momentum": MOMENTUM_SQL,
        "sector_overview": SECTOR_OVERVIEW_SQL,
        "portfolio_bias": PORTFOLIO_BIAS_SQL,
        "coverage": COVERAGE_SQL,
        "volatility": VOLATILITY_SQL,
        "recent_sessions": RECENT_SESSIONS_SQL,
        "rebase_series": REBASE_SERIES_SQL,
        "sector_index": SECTOR_INDEX_SQL,
        "sector_index_aligned": SECTOR_INDEX_ALIGNED_SQL,
        "price_history": PRICE_HISTORY_SQL,
        "drawdown_history": DRAWDOWN_HISTORY_SQL,
        "check_positive_close": CHECK_POSITIVE_CLOSE_SQL,
        "check_relationships": CHECK_RELATIONSHIPS_SQL,
        "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "source_freshness": SOURCE_FRESHNESS_SQL,
        "instruments_load": INSTRUMENTS_LOAD_SQL,
        "top_movers": TOP_MOVERS_SQL,
        "movers_by_sector": MOVERS_BY_SECTOR_SQL,
        "deepest_drawdowns": DEEPEST_DRAWDOWNS_SQL,
        "unusual_moves": UNUSUAL_MOVES_SQL,
        "uptrend_screen": UPTREND_SCREEN_SQL,
        "asset_class_asof": ASSET_CLASS_ASOF_SQL,
        "ticker_board": TICKER_BOARD_SQL,
        "snapshot_close_lookup": SNAPSHOT_CLOSE_LOOKUP_SQL,
        "bars_rejected": BARS_REJECTED_SQL,
        "run_summary": RUN_SUMMARY_SQL,
        "trace_summary": TRACE_SUMMARY_SQL,
        **MORE_SQL,
    }
