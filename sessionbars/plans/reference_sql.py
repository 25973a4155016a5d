"""Reference SQL (DuckDB dialect) stating what the bar-store queries return.

Each constant is a complete query over the tables registered as views under their
names (`minute_bars`, `instruments`, `import_runs`, `time_windows`). They are written
directly from the definitions, row by row and without the Spark plans' tricks, and
tests compare every Spark query with its statement here.
"""

from __future__ import annotations

CT = "America/Chicago"

# Distinct stored rows; trading-day bounds; every one-minute instant of each stored
# trading day with its CT minute of day.
_BASE = f"""
b AS (SELECT DISTINCT * FROM minute_bars),
days AS (SELECT DISTINCT instrument_id, trading_date_ct_int FROM b),
caldays AS (
  SELECT d,
         CAST(epoch(timezone('{CT}', strptime(CAST(d AS VARCHAR), '%Y%m%d') - INTERVAL 7 HOUR)) AS BIGINT) AS ds,
         CAST(epoch(timezone('{CT}', strptime(CAST(d AS VARCHAR), '%Y%m%d') + INTERVAL 17 HOUR)) AS BIGINT) AS de
  FROM (SELECT DISTINCT trading_date_ct_int AS d FROM b)),
instants AS (
  SELECT d, t, hour(timezone('{CT}', to_timestamp(t))) * 60 + minute(timezone('{CT}', to_timestamp(t))) AS m
  FROM (SELECT d, unnest(range(ds, de, 60)) AS t FROM caldays))"""


def _inw(m: str, s: str, e: str) -> str:
    return f"(CASE WHEN {s} <= {e} THEN {m} BETWEEN {s} AND {e} ELSE ({m} >= {s} OR {m} <= {e}) END)"


def _window_metrics(windows_cte: str, tol: str) -> str:
    """Per instrument, day and window of `w(name, s, e)`: metrics and coverage at tolerance `tol`."""
    return f"""
WITH {_BASE},
w(name, s, e) AS ({windows_cte}),
bw AS (SELECT b.*, w.name FROM b JOIN w ON {_inw('b.ct_minute_of_day', 'w.s', 'w.e')}),
agg AS (SELECT instrument_id, trading_date_ct_int, name, max(high) AS high, min(low) AS low,
               sum(volume) AS volume, sum(trades_count) AS trades, count(DISTINCT ts_start_utc) AS n,
               min(ts_start_utc) AS t0, max(ts_start_utc) AS t1
        FROM bw GROUP BY ALL),
op AS (SELECT bw.instrument_id, bw.trading_date_ct_int, bw.name, min(bw.open) AS open
       FROM bw JOIN agg USING (instrument_id, trading_date_ct_int, name) WHERE bw.ts_start_utc = agg.t0 GROUP BY ALL),
cl AS (SELECT bw.instrument_id, bw.trading_date_ct_int, bw.name, min(bw.close) AS close
       FROM bw JOIN agg USING (instrument_id, trading_date_ct_int, name) WHERE bw.ts_start_utc = agg.t1 GROUP BY ALL),
exp AS (SELECT i.d, w.name, count(*) FILTER (WHERE {_inw('i.m', 'w.s', 'w.e')}) AS expected
        FROM instants i, w GROUP BY ALL),
grid AS (SELECT days.*, w.name FROM days, w),
m AS (
  SELECT g.instrument_id, g.trading_date_ct_int, g.name AS window_name, op.open, agg.high, agg.low, cl.close,
         agg.high - agg.low AS range, CAST(coalesce(agg.volume, 0) AS BIGINT) AS volume,
         CAST(coalesce(agg.trades, 0) AS BIGINT) AS trades_count, CAST(coalesce(agg.n, 0) AS BIGINT) AS bar_count,
         CAST(exp.expected AS BIGINT) AS expected_bar_count
  FROM grid g
  LEFT JOIN agg USING (instrument_id, trading_date_ct_int, name)
  LEFT JOIN op USING (instrument_id, trading_date_ct_int, name)
  LEFT JOIN cl USING (instrument_id, trading_date_ct_int, name)
  JOIN exp ON exp.d = g.trading_date_ct_int AND exp.name = g.name),
c AS (
  SELECT *, bar_count > 0 AND (CASE WHEN expected_bar_count = 0 THEN 0.0
            ELSE CAST(greatest(0, expected_bar_count - bar_count) AS DOUBLE) / expected_bar_count END) <= {tol}
            AS is_complete
  FROM m)
SELECT *, CASE WHEN is_complete THEN NULL WHEN bar_count = 0 THEN 'NO_DATA'
               ELSE 'MISSING_EXCEEDS_TOLERANCE' END AS reason
FROM c"""


_RTH = "VALUES ('RTH', 510, 959)"
_ON = "VALUES ('ON', 1020, 509)"
_SESSIONS = "VALUES ('ON', 1020, 509), ('RTH', 510, 959), ('FULL_DAY', 1020, 959)"
_VALID_SAVED = """SELECT window_name, start_minute_ct, end_minute_ct FROM time_windows
  WHERE anchor = 'TRADING_DATE_CT' AND start_minute_ct BETWEEN 0 AND 1439 AND end_minute_ct BETWEEN 0 AND 1439"""

_METRIC_COLS = ("instrument_id, trading_date_ct_int, open, high, low, close, range, volume, trades_count, "
                "bar_count, expected_bar_count, is_complete, reason")

WINDOW_METRICS_DAILY_SQL = f"SELECT {_METRIC_COLS} FROM ({_window_metrics(_RTH, '0.05')})"

SESSION_SUMMARY_DAILY_SQL = (
    "SELECT instrument_id, trading_date_ct_int, window_name AS session, open, high, low, close, range, volume, "
    "trades_count, bar_count, expected_bar_count, is_complete, reason "
    f"FROM ({_window_metrics(_SESSIONS, '0.10')})")

MULTI_WINDOW_METRICS_SQL = (
    "SELECT instrument_id, trading_date_ct_int, window_name, open, high, low, close, range, volume, trades_count, "
    f"bar_count, expected_bar_count, is_complete, reason FROM ({_window_metrics(_VALID_SAVED, '0.05')})")

WINDOW_COVERAGE_SQL = f"""
SELECT instrument_id, trading_date_ct_int, window_name, bar_count AS observed_bar_count, expected_bar_count,
       CAST(greatest(0, expected_bar_count - bar_count) AS BIGINT) AS missing_bar_count,
       CASE WHEN expected_bar_count = 0 THEN 0.0
            ELSE CAST(greatest(0, expected_bar_count - bar_count) AS DOUBLE) / expected_bar_count END AS missing_ratio,
       is_complete, reason
FROM ({_window_metrics(_VALID_SAVED, '0.05')})"""


def _summary(daily_sql: str, keys: str) -> str:
    stats = []
    for short, col in (("range", "range"), ("volume", "volume"), ("trades", "trades_count")):
        v, f = f"CAST({col} AS DOUBLE)", "FILTER (WHERE is_complete)"
        stats.append(f"avg({v}) {f} AS mean_{short}, quantile_cont({v}, 0.5) {f} AS median_{short}, "
                     f"quantile_cont({v}, 0.25) {f} AS p25_{short}, quantile_cont({v}, 0.75) {f} AS p75_{short}, "
                     f"quantile_cont({v}, 0.9) {f} AS p90_{short}")
    return f"""
SELECT {keys}, count(*) AS days_in_range, count(*) FILTER (WHERE is_complete) AS included_days,
       count(*) FILTER (WHERE reason = 'NO_DATA') AS excluded_no_data,
       count(*) FILTER (WHERE reason = 'MISSING_EXCEEDS_TOLERANCE') AS excluded_missing,
       {', '.join(stats)}
FROM ({daily_sql}) GROUP BY {keys}"""


WINDOW_METRICS_SUMMARY_SQL = _summary(WINDOW_METRICS_DAILY_SQL, "instrument_id")
SESSION_SUMMARY_STATS_SQL = _summary(SESSION_SUMMARY_DAILY_SQL, "instrument_id, session")

WINDOW_METRICS_MONTHLY_SQL = f"""
SELECT instrument_id, trading_date_ct_int // 100 AS trading_month, count(*) AS days,
       count(*) FILTER (WHERE is_complete) AS included_days,
       avg(range) FILTER (WHERE is_complete) AS mean_range,
       quantile_cont(range, 0.5) FILTER (WHERE is_complete) AS median_range,
       max(range) FILTER (WHERE is_complete) AS max_range,
       CAST(coalesce(sum(volume) FILTER (WHERE is_complete), 0) AS BIGINT) AS total_volume,
       avg(CAST(volume AS DOUBLE)) FILTER (WHERE is_complete) AS mean_volume
FROM ({WINDOW_METRICS_DAILY_SQL}) GROUP BY ALL"""

WINDOW_PAIR_SQL = f"""
WITH x AS ({_window_metrics(_RTH, '0.05')}), y AS ({_window_metrics(_ON, '0.10')})
SELECT x.instrument_id, x.trading_date_ct_int, x.high AS x_high, x.low AS x_low, x.bar_count AS x_bar_count,
       y.high AS y_high, y.low AS y_low, y.bar_count AS y_bar_count
FROM x JOIN y USING (instrument_id, trading_date_ct_int)"""

RANGE_BREAK_DAILY_SQL = f"""
WITH x AS ({_window_metrics(_RTH, '0.05')}), y AS ({_window_metrics(_ON, '0.10')}),
j AS (SELECT x.instrument_id, x.trading_date_ct_int, x.high AS x_high, x.low AS x_low, y.high AS y_high,
             y.low AS y_low, x.reason AS x_reason, y.reason AS y_reason,
             x.reason IS NULL AND y.reason IS NULL AS is_included
      FROM x JOIN y USING (instrument_id, trading_date_ct_int)),
f AS (SELECT *, CASE WHEN is_included THEN x_high - y_high > 0 END AS broke_up,
                CASE WHEN is_included THEN y_low - x_low > 0 END AS broke_down FROM j)
SELECT instrument_id, trading_date_ct_int, x_high, x_low, y_high, y_low, broke_up, broke_down,
       broke_up OR broke_down AS broke_either, broke_up AND broke_down AS broke_both,
       CASE WHEN is_included THEN greatest(0.0, x_high - y_high) END AS break_up_size,
       CASE WHEN is_included THEN greatest(0.0, y_low - x_low) END AS break_down_size,
       broke_up OR broke_down AS is_breach, is_included, x_reason, y_reason
FROM f"""

RANGE_BREAK_SUMMARY_SQL = f"""
WITH d AS ({RANGE_BREAK_DAILY_SQL}),
c AS (SELECT instrument_id, count(*) AS days_in_range, count(*) FILTER (WHERE is_included) AS total_days_evaluated,
             count(*) FILTER (WHERE is_included AND broke_up) AS break_up_count,
             count(*) FILTER (WHERE is_included AND broke_down) AS break_down_count,
             count(*) FILTER (WHERE is_included AND broke_either) AS break_either_count,
             count(*) FILTER (WHERE is_included AND broke_both) AS break_both_count,
             count(*) FILTER (WHERE is_included AND NOT broke_either) AS no_break_count
      FROM d GROUP BY instrument_id)
SELECT instrument_id, days_in_range, total_days_evaluated, days_in_range - total_days_evaluated AS excluded_days,
       break_up_count, 100.0 * break_up_count / nullif(total_days_evaluated, 0) AS break_up_pct,
       break_down_count, 100.0 * break_down_count / nullif(total_days_evaluated, 0) AS break_down_pct,
       break_either_count, 100.0 * break_either_count / nullif(total_days_evaluated, 0) AS break_either_pct,
       break_both_count, 100.0 * break_both_count / nullif(total_days_evaluated, 0) AS break_both_pct,
       no_break_count, 100.0 * no_break_count / nullif(total_days_evaluated, 0) AS no_break_pct
FROM c"""

ROLLING_BREACH_RATE_SQL = f"""
WITH d AS ({RANGE_BREAK_DAILY_SQL}),
r AS (SELECT instrument_id, trading_date_ct_int,
        sum(CASE WHEN is_included THEN 1 ELSE 0 END) OVER w AS n,
        sum(CASE WHEN is_included AND is_breach THEN 1 ELSE 0 END) OVER w AS k,
        sum(CASE WHEN is_included THEN 0 ELSE 1 END) OVER w AS ex
      FROM d WINDOW w AS (PARTITION BY instrument_id ORDER BY trading_date_ct_int
                          ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT instrument_id, trading_date_ct_int, CAST(n AS INTEGER) AS rolling_n, CAST(k AS INTEGER) AS rolling_breach_count,
       CAST(k AS DOUBLE) / nullif(n, 0) AS rolling_breach_rate, CAST(ex AS INTEGER) AS rolling_excluded_days
FROM r"""

ROLLING_BREACH_CROSS_SYMBOL_SQL = f"""
SELECT trading_date_ct_int, count(*) AS n_symbols, avg(rolling_breach_rate) AS avg_rate,
       stddev_samp(rolling_breach_rate) AS stddev_rate, min(rolling_breach_rate) AS min_rate,
       max(rolling_breach_rate) AS max_rate
FROM ({ROLLING_BREACH_RATE_SQL}) WHERE rolling_breach_rate IS NOT NULL GROUP BY trading_date_ct_int"""

GAP_FILL_DAILY_SQL = f"""
WITH p AS ({_window_metrics(_RTH, '0.10')}), r AS ({_window_metrics(_RTH, '0.05')}),
h AS ({_window_metrics("VALUES ('H', 510, 569)", '0.05')}),
d AS (SELECT r.instrument_id, r.trading_date_ct_int, p.close AS close, p.reason AS p_reason, r.open AS open,
             r.high AS rh, r.low AS rl, r.reason AS r_reason, h.high AS hh, h.low AS hl, h.reason AS h_reason
      FROM r JOIN p USING (instrument_id, trading_date_ct_int) JOIN h USING (instrument_id, trading_date_ct_int)),
l AS (SELECT *, lag(trading_date_ct_int) OVER w AS prev_trading_date, lag(close) OVER w AS prev_close,
             lag(p_reason) OVER w AS prev_reason
      FROM d WINDOW w AS (PARTITION BY instrument_id ORDER BY trading_date_ct_int)),
e AS (SELECT *, CASE WHEN prev_reason IS NOT NULL THEN 'prev_rth:' || prev_reason
                     WHEN r_reason IS NOT NULL THEN 'rth:' || r_reason
                     WHEN h_reason IS NOT NULL THEN 'first_hour:' || h_reason END AS exclusion_reason,
             open - prev_close AS g
      FROM l WHERE prev_trading_date IS NOT NULL)
SELECT instrument_id, prev_trading_date, trading_date_ct_int, prev_close, open AS next_open,
       CASE WHEN exclusion_reason IS NULL THEN g END AS gap_size,
       CASE WHEN exclusion_reason IS NULL THEN (CASE WHEN g > 0 THEN 'up' WHEN g < 0 THEN 'down' ELSE 'flat' END)
            END AS gap_direction,
       CASE WHEN exclusion_reason IS NULL THEN (CASE WHEN g > 0 THEN rl <= prev_close WHEN g < 0 THEN rh >= prev_close
            ELSE TRUE END) END AS filled_in_rth,
       CASE WHEN exclusion_reason IS NULL THEN (CASE WHEN g > 0 THEN hl <= prev_close WHEN g < 0 THEN hh >= prev_close
            ELSE TRUE END) END AS filled_in_first_hour,
       exclusion_reason IS NULL AS is_included, exclusion_reason
FROM e"""

GAP_FILL_SUMMARY_SQL = f"""
WITH d AS ({GAP_FILL_DAILY_SQL}),
c AS (SELECT instrument_id, count(*) AS total_pairs, count(*) FILTER (WHERE is_included) AS total_pairs_evaluated,
             count(*) FILTER (WHERE is_included AND filled_in_rth) AS fill_rth_count,
             count(*) FILTER (WHERE is_included AND filled_in_first_hour) AS fill_first_hour_count,
             count(*) FILTER (WHERE is_included AND gap_direction = 'up') AS gap_up_count,
             count(*) FILTER (WHERE is_included AND gap_direction = 'down') AS gap_down_count,
             count(*) FILTER (WHERE is_included AND gap_direction = 'flat') AS gap_flat_count,
             min(gap_size) FILTER (WHERE gap_direction = 'up') AS gap_up_min,
             max(gap_size) FILTER (WHERE gap_direction = 'up') AS gap_up_max,
             avg(gap_size) FILTER (WHERE gap_direction = 'up') AS gap_up_avg,
             min(gap_size) FILTER (WHERE gap_direction = 'down') AS gap_down_min,
             max(gap_size) FILTER (WHERE gap_direction = 'down') AS gap_down_max,
             avg(gap_size) FILTER (WHERE gap_direction = 'down') AS gap_down_avg
      FROM d GROUP BY instrument_id)
SELECT instrument_id, total_pairs, total_pairs_evaluated, total_pairs - total_pairs_evaluated AS excluded_pairs,
       fill_rth_count, 100.0 * fill_rth_count / nullif(total_pairs_evaluated, 0) AS fill_rth_pct,
       fill_first_hour_count, 100.0 * fill_first_hour_count / nullif(total_pairs_evaluated, 0) AS fill_first_hour_pct,
       gap_up_count, 100.0 * gap_up_count / nullif(total_pairs_evaluated, 0) AS gap_up_pct,
       gap_down_count, 100.0 * gap_down_count / nullif(total_pairs_evaluated, 0) AS gap_down_pct,
       gap_flat_count, 100.0 * gap_flat_count / nullif(total_pairs_evaluated, 0) AS gap_flat_pct,
       gap_up_min, gap_up_max, gap_up_avg, gap_down_min, gap_down_max, gap_down_avg
FROM c"""

ROLLING_GAP_FILL_RATE_SQL = f"""
WITH d AS ({GAP_FILL_DAILY_SQL}),
r AS (SELECT instrument_id, trading_date_ct_int,
        sum(CASE WHEN is_included THEN 1 ELSE 0 END) OVER w AS n,
        sum(CASE WHEN is_included AND filled_in_rth THEN 1 ELSE 0 END) OVER w AS k,
        sum(CASE WHEN is_included THEN 0 ELSE 1 END) OVER w AS ex
      FROM d WINDOW w AS (PARTITION BY instrument_id ORDER BY trading_date_ct_int
                          ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT instrument_id, trading_date_ct_int, CAST(n AS INTEGER) AS rolling_n, CAST(k AS INTEGER) AS rolling_fill_count,
       CAST(k AS DOUBLE) / nullif(n, 0) AS rolling_fill_rate, CAST(ex AS INTEGER) AS rolling_excluded
FROM r"""


def _labels(bcol: str) -> str:
    """session, period_index and tpo of a half-hour bucket minute."""
    idx = (f"CASE WHEN {bcol} >= 1020 OR {bcol} < 510 THEN ((({bcol} - 1020) % 1440 + 1440) % 1440) // 30 "
           f"WHEN {bcol} <= 959 THEN ({bcol} - 510) // 30 END")
    base = f"CASE WHEN {bcol} >= 1020 OR {bcol} < 510 THEN 97 ELSE 65 END"
    return (f"CASE WHEN {bcol} >= 1020 OR {bcol} < 510 THEN 'ON' WHEN {bcol} <= 959 THEN 'RTH' END AS session, "
            f"CAST({idx} AS INTEGER) AS period_index, "
            f"CASE WHEN ({idx}) IS NULL THEN NULL WHEN ({idx}) < 26 THEN chr(CAST({base} + ({idx}) AS INTEGER)) "
            f"ELSE chr(CAST({base} + ({idx}) // 26 - 1 AS INTEGER)) || chr(CAST({base} + ({idx}) % 26 AS INTEGER)) "
            f"END AS tpo")


SESSION_TAG_BARS_SQL = f"""
SELECT *, {_labels('(ct_minute_of_day - ct_minute_of_day % 30)')} FROM (SELECT DISTINCT * FROM minute_bars)"""

ROLLUP_30M_SQL = f"""
WITH b AS (SELECT DISTINCT *, ct_minute_of_day - ct_minute_of_day % 30 AS bm,
                  ts_start_utc // 60 - ct_minute_of_day % 30 AS g FROM minute_bars),
a AS (SELECT instrument_id, trading_date_ct_int, bm, g, min(ts_start_utc) AS t0, max(ts_start_utc) AS t1,
             max(high) AS high, min(low) AS low, sum(volume) AS volume, sum(trades_count) AS trades, count(*) AS n
      FROM b GROUP BY ALL),
o AS (SELECT a.instrument_id, a.trading_date_ct_int, a.bm, a.g, min(b.open) AS open FROM a
      JOIN b ON b.instrument_id = a.instrument_id AND b.trading_date_ct_int = a.trading_date_ct_int
            AND b.bm = a.bm AND b.g = a.g AND b.ts_start_utc = a.t0 GROUP BY ALL),
c AS (SELECT a.instrument_id, a.trading_date_ct_int, a.bm, a.g, min(b.close) AS close FROM a
      JOIN b ON b.instrument_id = a.instrument_id AND b.trading_date_ct_int = a.trading_date_ct_int
            AND b.bm = a.bm AND b.g = a.g AND b.ts_start_utc = a.t1 GROUP BY ALL)
SELECT a.instrument_id, a.t0 AS bucket_start_utc, a.trading_date_ct_int, CAST(a.bm AS INTEGER) AS bucket_ct_minute_of_day,
       {_labels('a.bm')}, o.open, a.high, a.low, c.close, CAST(a.volume AS BIGINT) AS volume,
       CAST(a.trades AS BIGINT) AS trades_count, CAST(a.n AS INTEGER) AS bar_count_1m,
       CASE WHEN a.n = 30 THEN 1 ELSE 0 END AS is_complete, CAST(NULL AS BIGINT) AS derived_from_import_id
FROM a JOIN o USING (instrument_id, trading_date_ct_int, bm, g) JOIN c USING (instrument_id, trading_date_ct_int, bm, g)"""

BUCKET_COMPLETENESS_DAILY_SQL = f"""
SELECT instrument_id, trading_date_ct_int, coalesce(session, 'NONE') AS session, count(*) AS n_buckets,
       count(*) FILTER (WHERE is_complete = 1) AS n_complete, count(*) FILTER (WHERE is_complete <> 1) AS n_partial,
       CAST(sum(bar_count_1m) AS BIGINT) AS bars
FROM ({ROLLUP_30M_SQL}) GROUP BY ALL"""

TPO_PERIOD_PROFILE_SQL = f"""
SELECT instrument_id, session, period_index, tpo, count(*) AS n_buckets, avg(high - low) AS mean_range,
       quantile_cont(high - low, 0.5) AS median_range, avg(CAST(volume AS DOUBLE)) AS mean_volume,
       avg(CAST(trades_count AS DOUBLE)) AS mean_trades
FROM ({ROLLUP_30M_SQL}) WHERE is_complete = 1 AND session IS NOT NULL GROUP BY ALL"""

TRADING_CALENDAR_SQL = f"""
WITH bounds AS (SELECT min(trading_date_ct_int) AS lo, max(trading_date_ct_int) AS hi FROM minute_bars),
dates AS (SELECT CAST(strftime(x, '%Y%m%d') AS INTEGER) AS d
          FROM bounds, unnest(generate_series(strptime(CAST(lo AS VARCHAR), '%Y%m%d'),
                                              strptime(CAST(hi AS VARCHAR), '%Y%m%d'), INTERVAL 1 DAY)) AS t(x)),
caldays AS (
  SELECT d,
         CAST(epoch(timezone('{CT}', strptime(CAST(d AS VARCHAR), '%Y%m%d') - INTERVAL 7 HOUR)) AS BIGINT) AS ds,
         CAST(epoch(timezone('{CT}', strptime(CAST(d AS VARCHAR), '%Y%m%d') + INTERVAL 17 HOUR)) AS BIGINT) AS de
  FROM dates),
i AS (SELECT d, hour(timezone('{CT}', to_timestamp(t))) * 60 + minute(timezone('{CT}', to_timestamp(t))) AS m
      FROM (SELECT d, unnest(range(ds, de, 60)) AS t FROM caldays))
SELECT c.d AS trading_date_ct_int, c.ds AS first_ts_utc, CAST(count(*) AS INTEGER) AS n_minutes,
       CAST(count(*) FILTER (WHERE m >= 1020 OR m <= 509) AS INTEGER) AS on_expected,
       CAST(count(*) FILTER (WHERE m BETWEEN 510 AND 959) AS INTEGER) AS rth_expected,
       CAST(count(*) FILTER (WHERE m >= 1020 OR m <= 959) AS INTEGER) AS full_day_expected,
       count(*) <> 1440 AS is_clock_change
FROM caldays c JOIN i ON i.d = c.d GROUP BY c.d, c.ds"""

MINUTE_GAP_REPORT_SQL = f"""
WITH {_BASE},
present AS (SELECT DISTINCT instrument_id, ts_start_utc FROM minute_bars),
expected AS (SELECT days.instrument_id, days.trading_date_ct_int, i.t
             FROM days JOIN instants i ON i.d = days.trading_date_ct_int WHERE NOT (i.m BETWEEN 960 AND 1019)),
missing AS (SELECT e.* FROM expected e ANTI JOIN present p
            ON p.instrument_id = e.instrument_id AND p.ts_start_utc = e.t),
runs AS (SELECT *, t - 60 * row_number() OVER (PARTITION BY instrument_id, trading_date_ct_int ORDER BY t) AS grp
         FROM missing)
SELECT instrument_id, trading_date_ct_int, min(t) AS gap_start_utc, max(t) AS gap_end_utc, count(*) AS n_minutes
FROM runs GROUP BY instrument_id, trading_date_ct_int, grp"""

CALENDAR_FIELD_CHECK_SQL = f"""
WITH k AS (SELECT DISTINCT instrument_id, ts_start_utc, trading_date_ct_int, ct_minute_of_day FROM minute_bars),
d AS (SELECT *, CAST(strftime(timezone('{CT}', to_timestamp(ts_start_utc)) + INTERVAL 7 HOUR, '%Y%m%d') AS INTEGER)
                  AS derived_trading_date,
             CAST(hour(timezone('{CT}', to_timestamp(ts_start_utc))) * 60
                  + minute(timezone('{CT}', to_timestamp(ts_start_utc))) AS INTEGER) AS derived_minute
      FROM k)
SELECT * FROM d WHERE trading_date_ct_int <> derived_trading_date OR ct_minute_of_day <> derived_minute"""

BAR_RANGE_SCAN_SQL = "SELECT * FROM minute_bars WHERE trading_date_ct_int BETWEEN 20240101 AND 20240331"

WINDOW_SPEC_CHECK_SQL = """
WITH r AS (SELECT window_name, start_minute_ct AS s, end_minute_ct AS e,
                  CASE WHEN anchor IS DISTINCT FROM 'TRADING_DATE_CT' THEN 'bad_anchor'
                       WHEN start_minute_ct IS NULL OR end_minute_ct IS NULL THEN 'null_bound'
                       WHEN start_minute_ct NOT BETWEEN 0 AND 1439 THEN 'start_out_of_range'
                       WHEN end_minute_ct NOT BETWEEN 0 AND 1439 THEN 'end_out_of_range' END AS reason
           FROM time_windows)
SELECT window_name, reason IS NULL AS is_valid, reason,
       CASE WHEN reason IS NULL THEN s > e END AS wraps,
       CASE WHEN reason IS NULL THEN CAST(e - s + 1 + CASE WHEN s > e THEN 1440 ELSE 0 END AS INTEGER) END
         AS length_minutes,
       CASE WHEN reason IS NULL THEN s % 30 = 0 AND (e + 1) % 30 = 0 END AS is_30m_aligned
FROM r"""

CONSTRAINT_CHECK_SQL = """
SELECT 'minute_bars' AS table_name, rule, violations FROM (
  SELECT
    count(*) FILTER (WHERE instrument_id IS NULL) AS "not_null:instrument_id",
    count(*) FILTER (WHERE ts_start_utc IS NULL) AS "not_null:ts_start_utc",
    count(*) FILTER (WHERE trading_date_ct_int IS NULL) AS "not_null:trading_date_ct_int",
    count(*) FILTER (WHERE ct_minute_of_day IS NULL) AS "not_null:ct_minute_of_day",
    count(*) FILTER (WHERE open IS NULL) AS "not_null:open",
    count(*) FILTER (WHERE high IS NULL) AS "not_null:high",
    count(*) FILTER (WHERE low IS NULL) AS "not_null:low",
    count(*) FILTER (WHERE close IS NULL) AS "not_null:close",
    count(*) FILTER (WHERE volume IS NULL) AS "not_null:volume",
    count(*) FILTER (WHERE trades_count IS NULL) AS "not_null:trades_count",
    count(*) FILTER (WHERE ct_minute_of_day < 0 OR ct_minute_of_day > 1439) AS minute_range,
    count(*) FILTER (WHERE volume < 0) AS volume_nonneg,
    count(*) FILTER (WHERE trades_count < 0) AS trades_nonneg,
    count(*) FILTER (WHERE high < low) AS high_ge_low,
    count(*) FILTER (WHERE open < low OR open > high OR close < low OR close > high) AS ohlc_envelope
  FROM minute_bars) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
UNION ALL
SELECT 'import_runs' AS table_name, rule, violations FROM (
  SELECT
    count(*) FILTER (WHERE merge_policy NOT IN ('skip', 'overwrite')) AS policy_values,
    count(*) FILTER (WHERE status NOT IN ('success', 'failed')) AS status_values,
    count(*) FILTER (WHERE row_count_read < 0 OR row_count_inserted < 0 OR row_count_updated < 0
                     OR row_count_rejected < 0) AS counts_nonneg
  FROM import_runs) UNPIVOT (violations FOR rule IN (COLUMNS(*)))"""

DUPLICATE_KEY_CHECK_SQL = """
SELECT 'minute_bars' AS table_name, 'instrument_id,ts_start_utc' AS key_name,
       CAST(instrument_id AS VARCHAR) || ',' || CAST(ts_start_utc AS VARCHAR) AS key_value,
       count(*) AS n_rows, count(DISTINCT minute_bars) AS n_distinct_rows
FROM minute_bars GROUP BY instrument_id, ts_start_utc HAVING count(*) > 1
UNION ALL
SELECT 'instruments', 'instrument_id', CAST(instrument_id AS VARCHAR), count(*), count(DISTINCT instruments)
FROM instruments GROUP BY instrument_id HAVING count(*) > 1
UNION ALL
SELECT 'instruments', 'symbol', symbol, count(*), count(DISTINCT instruments)
FROM instruments GROUP BY symbol HAVING count(*) > 1
UNION ALL
SELECT 'import_runs', 'import_id', CAST(import_id AS VARCHAR), count(*), count(DISTINCT import_runs)
FROM import_runs GROUP BY import_id HAVING count(*) > 1"""

ORPHAN_CHECK_SQL = """
SELECT 'minute_bars' AS table_name, 'instrument_id' AS column_name, instrument_id AS value, count(*) AS n_rows
FROM minute_bars WHERE instrument_id NOT IN (SELECT instrument_id FROM instruments) GROUP BY instrument_id
UNION ALL
SELECT 'import_runs', 'instrument_id', instrument_id, count(*)
FROM import_runs WHERE instrument_id NOT IN (SELECT instrument_id FROM instruments) GROUP BY instrument_id
UNION ALL
SELECT 'minute_bars', 'source_import_id', source_import_id, count(*)
FROM minute_bars WHERE source_import_id IS NOT NULL
  AND source_import_id NOT IN (SELECT import_id FROM import_runs) GROUP BY source_import_id"""

BAR_LINEAGE_COUNTS_SQL = """
WITH k AS (SELECT source_import_id, count(DISTINCT (instrument_id, ts_start_utc)) AS n,
                  min(ts_start_utc) AS first_ts, max(ts_start_utc) AS last_ts
           FROM minute_bars WHERE source_import_id IS NOT NULL GROUP BY source_import_id)
SELECT r.import_id, r.instrument_id, r.status, r.row_count_inserted, coalesce(k.n, 0) AS n_bars_now,
       k.first_ts, k.last_ts
FROM import_runs r LEFT JOIN k ON k.source_import_id = r.import_id"""

IMPORT_RUN_SUMMARY_SQL = """
SELECT instrument_id, count(*) AS n_runs, count(*) FILTER (WHERE status = 'success') AS n_success,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       count(*) FILTER (WHERE finished_at_utc IS NULL) AS n_unfinished,
       CAST(sum(row_count_read) AS BIGINT) AS rows_read, CAST(sum(row_count_inserted) AS BIGINT) AS rows_inserted,
       CAST(sum(row_count_updated) AS BIGINT) AS rows_updated, CAST(sum(row_count_rejected) AS BIGINT) AS rows_rejected,
       min(started_at_utc) AS first_started, max(started_at_utc) AS last_started,
       arg_max_null(error_summary, (started_at_utc, import_id)) FILTER (WHERE status = 'failed') AS last_error
FROM import_runs GROUP BY instrument_id"""

DATASET_OVERVIEW_SQL = """
WITH c AS (SELECT instrument_id, min(ts_start_utc) AS first_ts, max(ts_start_utc) AS last_ts,
                  min(trading_date_ct_int) AS first_trading_date, max(trading_date_ct_int) AS last_trading_date,
                  count(DISTINCT ts_start_utc) AS n_bars, count(DISTINCT trading_date_ct_int) AS n_days
           FROM minute_bars GROUP BY instrument_id),
l AS (SELECT instrument_id, arg_max(import_id, (started_at_utc, import_id)) AS last_import_id,
             arg_max(status, (started_at_utc, import_id)) AS last_import_status,
             max(started_at_utc) AS last_import_started
      FROM import_runs GROUP BY instrument_id),
ids AS (SELECT instrument_id FROM instruments UNION SELECT instrument_id FROM minute_bars)
SELECT ids.instrument_id, i.symbol, c.first_ts, c.last_ts, c.first_trading_date, c.last_trading_date,
       coalesce(c.n_bars, 0) AS n_bars, coalesce(c.n_days, 0) AS n_days, l.last_import_id, l.last_import_status,
       l.last_import_started
FROM ids LEFT JOIN instruments i USING (instrument_id) LEFT JOIN c USING (instrument_id)
LEFT JOIN l USING (instrument_id)"""

QUERIES = {
    "window_metrics_daily": WINDOW_METRICS_DAILY_SQL,
    "window_metrics_summary": WINDOW_METRICS_SUMMARY_SQL,
    "window_metrics_monthly": WINDOW_METRICS_MONTHLY_SQL,
    "window_pair": WINDOW_PAIR_SQL,
    "window_coverage": WINDOW_COVERAGE_SQL,
    "multi_window_metrics": MULTI_WINDOW_METRICS_SQL,
    "range_break_daily": RANGE_BREAK_DAILY_SQL,
    "range_break_summary": RANGE_BREAK_SUMMARY_SQL,
    "rolling_breach_rate": ROLLING_BREACH_RATE_SQL,
    "rolling_breach_cross_symbol": ROLLING_BREACH_CROSS_SYMBOL_SQL,
    "session_summary_daily": SESSION_SUMMARY_DAILY_SQL,
    "session_summary_stats": SESSION_SUMMARY_STATS_SQL,
    "gap_fill_daily": GAP_FILL_DAILY_SQL,
    "gap_fill_summary": GAP_FILL_SUMMARY_SQL,
    "rolling_gap_fill_rate": ROLLING_GAP_FILL_RATE_SQL,
    "session_tag_bars": SESSION_TAG_BARS_SQL,
    "rollup_30m": ROLLUP_30M_SQL,
    "bucket_completeness_daily": BUCKET_COMPLETENESS_DAILY_SQL,
    "tpo_period_profile": TPO_PERIOD_PROFILE_SQL,
    "trading_calendar": TRADING_CALENDAR_SQL,
    "minute_gap_report": MINUTE_GAP_REPORT_SQL,
    "calendar_field_check": CALENDAR_FIELD_CHECK_SQL,
    "bar_range_scan": BAR_RANGE_SCAN_SQL,
    "window_spec_check": WINDOW_SPEC_CHECK_SQL,
    "constraint_check": CONSTRAINT_CHECK_SQL,
    "duplicate_key_check": DUPLICATE_KEY_CHECK_SQL,
    "orphan_check": ORPHAN_CHECK_SQL,
    "bar_lineage_counts": BAR_LINEAGE_COUNTS_SQL,
    "import_run_summary": IMPORT_RUN_SUMMARY_SQL,
    "dataset_overview": DATASET_OVERVIEW_SQL,
}
