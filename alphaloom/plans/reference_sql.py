"""Reference SQL for the deterministic jobs, written for DuckDB.

Each ``*_SQL`` constant states, independently of the Spark code, what one job
returns when the landed tables are registered as views under their own names
(``bar_lines``, ``fetch_log``, ``ticker_list``, ``model_pairs``).  The tests
run these statements with DuckDB and compare the results with the Spark jobs.

The shared steps are common table expressions, composed below in the same
order as the jobs build on each other: valid lines, consolidated bars, the
market table, features and the chronological split.
"""

# Valid lines: strict ISO day text, canonical ticker; and the quarantine.
LINES_CTE = r"""
classified AS (
  SELECT *,
         upper(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS symbol,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS bar_date
  FROM bar_lines
),
valid_lines AS (
  SELECT symbol, bar_date AS date, open, high, low, close, volume, source_file, run_id, fetched_at
  FROM classified WHERE bar_date IS NOT NULL
)"""

# Consolidated bars: the line of the latest fetch per (symbol, date).
BARS_CTE = LINES_CTE + r""",
ranked_lines AS (
  SELECT *,
         row_number() OVER (PARTITION BY symbol, date
                            ORDER BY fetched_at DESC NULLS LAST, run_id DESC NULLS LAST,
                                     close DESC NULLS LAST, volume DESC NULLS LAST,
                                     open DESC NULLS LAST, high DESC NULLS LAST,
                                     low DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY symbol, date) AS n_lines
  FROM valid_lines
),
bars AS (
  SELECT symbol, date, open, high, low, close, volume, run_id, fetched_at, n_lines
  FROM ranked_lines WHERE rn = 1
)"""

# Market table from all consolidated bars.
MARKET_CTE = BARS_CTE + r""",
filled AS (
  SELECT symbol, date, close,
         last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM bars
),
rets AS (
  SELECT symbol, date, close,
         c / NULLIF(lag(c) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS ret
  FROM filled
),
levels AS (
  SELECT date, avg(ret) AS market_return, avg(close) AS market_close FROM rets GROUP BY date
),
with_ma AS (
  SELECT *,
         CASE WHEN count(market_close) OVER (ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20
              THEN avg(market_close) OVER (ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END
           AS market_ma20,
         lag(market_close) OVER (ORDER BY date) AS prev_close
  FROM levels
),
market AS (
  SELECT date, market_return, market_close, market_ma20,
         CAST(CASE WHEN prev_close > market_ma20 THEN 1 ELSE 0 END AS INTEGER) AS market_regime
  FROM with_ma
)"""

# Features from complete bars joined with the market table.
FEATURES_CTE = MARKET_CTE + r""",
clean AS (
  SELECT b.symbol, b.date, b.open, b.high, b.low, b.close, b.volume,
         m.market_return, m.market_regime
  FROM bars b LEFT JOIN market m USING (date)
  WHERE b.open IS NOT NULL AND b.high IS NOT NULL AND b.low IS NOT NULL AND b.close IS NOT NULL
),
f1 AS (
  SELECT *,
         close / NULLIF(lag(close) OVER w, 0) - 1 AS daily_return,
         CASE WHEN close / (lag(close) OVER w + 1e-9) > 0
              THEN ln(close / (lag(close) OVER w + 1e-9)) END AS log_ret,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20,
         CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS std20
  FROM clean
  WINDOW w AS (PARTITION BY symbol ORDER BY date),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
f2 AS (
  SELECT *,
         CASE WHEN count(log_ret) OVER w20 = 20 THEN stddev_samp(log_ret) OVER w20 END AS volatility_20,
         4 * std20 / (ma20 + 1e-9) AS bb_width,
         log_ret - market_return AS relative_strength,
         lag(log_ret, 1) OVER w AS lag_logret_1,
         lag(log_ret, 2) OVER w AS lag_logret_2,
         lag(log_ret, 3) OVER w AS lag_logret_3,
         lag(log_ret, 5) OVER w AS lag_logret_5
  FROM f1
  WINDOW w AS (PARTITION BY symbol ORDER BY date),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
f3 AS (
  SELECT *, lead(relative_strength) OVER (PARTITION BY symbol ORDER BY date) AS target_alpha
  FROM f2
),
features AS (
  SELECT symbol, date, open, high, low, close, volume, market_return, market_regime,
         daily_return, log_ret, volatility_20, bb_width, relative_strength, target_alpha,
         CAST(CASE WHEN target_alpha > 0 THEN 1 ELSE 0 END AS INTEGER) AS target_cls,
         lag_logret_1, lag_logret_2, lag_logret_3, lag_logret_5
  FROM f3
  WHERE market_return IS NOT NULL AND market_regime IS NOT NULL AND daily_return IS NOT NULL
    AND log_ret IS NOT NULL AND volatility_20 IS NOT NULL AND bb_width IS NOT NULL
    AND relative_strength IS NOT NULL AND target_alpha IS NOT NULL
    AND lag_logret_1 IS NOT NULL AND lag_logret_2 IS NOT NULL AND lag_logret_3 IS NOT NULL
    AND lag_logret_5 IS NOT NULL AND volume IS NOT NULL
)"""

# Chronological split: first floor(0.8 n) rows train; last floor(0.2 n) rows form the tail.
SPLIT_CTE = FEATURES_CTE + r""",
numbered AS (
  SELECT *,
         CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER) AS row_no,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM features
),
split AS (
  SELECT *,
         CASE WHEN row_no <= (n * 4) // 5 THEN 'train' ELSE 'test' END AS split,
         row_no > n - n // 5 AS in_tail
  FROM numbered
)"""

TRADED_CTE = r"""
traded AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol
  FROM ticker_list WHERE list_name = 'traded'
)"""

UNIVERSE_CTE = r"""
universe AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol
  FROM ticker_list WHERE list_name = 'universe'
)"""

ATTEMPTS_CTE = r"""
attempts AS (
  SELECT DISTINCT ON (attempt_id) *,
         upper(regexp_replace(requested_symbol, '^\s+|\s+$', '', 'g')) AS symbol
  FROM fetch_log
),
latest AS (
  SELECT symbol,
         count(DISTINCT attempt_id) AS attempts,
         arg_max(attempt_id, (started_at, attempt_id)) AS last_attempt_id,
         arg_max(started_at, (started_at, attempt_id)) AS last_started_at,
         arg_max(status, (started_at, attempt_id)) AS last_status,
         arg_max(error_text, (started_at, attempt_id)) AS last_error
  FROM attempts GROUP BY symbol
)"""


def _pearson(a: str, b: str) -> str:
    return (
        f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
        f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END"
    )


def _self_corr(a: str) -> str:
    return f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"


_FEATURES = [
    "volume",
    "log_ret",
    "volatility_20",
    "bb_width",
    "relative_strength",
    "market_regime",
    "lag_logret_1",
    "lag_logret_2",
    "lag_logret_3",
    "lag_logret_5",
]
_LAG_FEATURES = ["lag_logret_1", "lag_logret_2", "lag_logret_3", "lag_logret_5"]

LOAD_BAR_LINES_SQL = "WITH " + LINES_CTE + "\nSELECT * FROM valid_lines"

CONSOLIDATE_BARS_SQL = "WITH " + BARS_CTE + "\nSELECT * FROM bars"

TAG_SYMBOL_FROM_FILE_SQL = r"""
WITH tagged AS (
  SELECT source_file,
         CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%\_data.csv' ESCAPE '\'
              THEN upper(regexp_replace(regexp_replace(regexp_extract(source_file, '([^/]*)$', 1),
                                                       '_data\.csv$', ''), '^\s+|\s+$', '', 'g'))
         END AS file_symbol,
         upper(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS line_symbol
  FROM bar_lines
)
SELECT source_file, any_value(file_symbol) AS file_symbol, count(*) AS lines,
       count(*) FILTER (WHERE file_symbol IS NULL OR line_symbol <> file_symbol) AS mismatched
FROM tagged GROUP BY source_file"""

READ_TRADED_FILES_SQL = (
    "WITH " + LINES_CTE + "," + TRADED_CTE
    + "\nSELECT v.* FROM valid_lines v WHERE v.symbol IN (SELECT symbol FROM traded)"
)

TRAILING_WINDOW_BARS_SQL = (
    "WITH " + BARS_CTE
    + "\nSELECT * FROM bars WHERE date BETWEEN CAST(DATE '2025-12-31' - INTERVAL 5 YEAR AS DATE)"
    + " AND DATE '2025-12-31'"
)

SELECT_UNIVERSE_SQL = (
    "WITH " + BARS_CTE + "," + TRADED_CTE
    + "\nSELECT * FROM bars WHERE symbol IN (SELECT symbol FROM traded)"
)

DROP_INCOMPLETE_SQL = (
    "WITH " + BARS_CTE
    + "\nSELECT * FROM bars WHERE open IS NOT NULL AND high IS NOT NULL"
    + " AND low IS NOT NULL AND close IS NOT NULL"
)

MISSING_SYMBOLS_SQL = (
    "WITH " + BARS_CTE + "," + UNIVERSE_CTE + "," + ATTEMPTS_CTE
    + r"""
SELECT u.symbol, coalesce(l.attempts, 0) AS attempts, l.last_status, l.last_error
FROM universe u LEFT JOIN latest l USING (symbol)
WHERE u.symbol NOT IN (SELECT DISTINCT symbol FROM bars)"""
)

RETRY_QUEUE_SQL = (
    "WITH " + UNIVERSE_CTE + "," + ATTEMPTS_CTE
    + r"""
SELECT u.symbol, l.last_attempt_id, l.last_started_at, l.last_error
FROM universe u LEFT JOIN latest l USING (symbol)
WHERE l.last_attempt_id IS NULL OR l.last_status = 'error'"""
)

RECONCILE_FETCH_COUNTS_SQL = r"""
WITH ok AS (
  SELECT DISTINCT ON (attempt_id) * FROM fetch_log WHERE status = 'ok'
),
logged AS (
  SELECT file_name, max(attempt_id) AS attempt_id, arg_max(rows_written, attempt_id) AS rows_written
  FROM ok GROUP BY file_name
),
landed AS (
  SELECT source_file AS file_name, count(*) AS landed_lines FROM bar_lines GROUP BY source_file
),
joined AS (
  SELECT coalesce(l.file_name, d.file_name) AS file_name, l.attempt_id, l.rows_written,
         coalesce(d.landed_lines, 0) AS landed_lines
  FROM logged l FULL OUTER JOIN landed d ON l.file_name = d.file_name
)
SELECT file_name, attempt_id, rows_written, landed_lines,
       CASE WHEN attempt_id IS NULL THEN 'unlogged'
            WHEN landed_lines = 0 THEN 'missing'
            WHEN landed_lines = rows_written THEN 'match'
            WHEN landed_lines < rows_written THEN 'short'
            ELSE 'excess' END AS verdict
FROM joined"""

BAR_QUALITY_REPORT_SQL = (
    "WITH " + BARS_CTE
    + r""",
flagged AS (
  SELECT *, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS chg
  FROM bars
)
SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS incomplete,
       count(*) FILTER (WHERE volume = 0) AS zero_volume,
       count(*) FILTER (WHERE close IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL
                          AND (close < low OR close > high)) AS outside_range,
       count(*) FILTER (WHERE chg < -0.25) AS big_drops
FROM flagged GROUP BY symbol"""
)

REVISION_AUDIT_SQL = (
    "WITH " + BARS_CTE
    + r""",
per_key AS (
  SELECT symbol, date,
         count(DISTINCT (open, high, low, close, volume)) AS versions,
         count(DISTINCT fetched_at) AS fetches,
         min(close) AS min_close, max(close) AS max_close
  FROM valid_lines GROUP BY symbol, date
)
SELECT p.symbol, p.date, p.versions, p.fetches, p.min_close, p.max_close, b.close AS kept_close
FROM per_key p LEFT JOIN bars b USING (symbol, date)
WHERE p.versions > 1"""
)

MARKET_CONTEXT_SQL = "WITH " + MARKET_CTE + "\nSELECT * FROM market"

BUILD_FEATURES_SQL = "WITH " + FEATURES_CTE + "\nSELECT * FROM features"

TRAIN_TEST_SPLIT_SQL = "WITH " + SPLIT_CTE + "\nSELECT symbol, date, row_no, split, in_tail FROM split"

CLASS_BALANCE_SQL = (
    "WITH " + SPLIT_CTE
    + r""",
counts AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE target_cls = 1) AS positives,
         count(*) FILTER (WHERE target_cls = 0) AS negatives
  FROM split WHERE split = 'train'
)
SELECT rows, positives, negatives,
       negatives::DOUBLE / NULLIF(positives, 0) AS ratio,
       rows::DOUBLE / NULLIF(2 * positives, 0) AS weight_pos,
       rows::DOUBLE / NULLIF(2 * negatives, 0) AS weight_neg
FROM counts"""
)

_STATS = ",\n  ".join(
    f"avg({c}::DOUBLE) AS {c}_mean, coalesce(NULLIF(stddev_pop({c}::DOUBLE), 0), 1.0) AS {c}_std"
    for c in _FEATURES
)
_Z = ",\n  ".join(f"({c}::DOUBLE - {c}_mean) / {c}_std AS {c}_z" for c in _FEATURES)

SCALE_FEATURES_SQL = (
    "WITH " + SPLIT_CTE
    + ",\nstats AS (\n  SELECT\n  " + _STATS + "\n  FROM split WHERE split = 'train'\n)\n"
    + "SELECT symbol, date, split,\n  " + _Z + "\nFROM split, stats"
)


def _corr_rows() -> str:
    rows = []
    for a in _FEATURES:
        for b in _FEATURES:
            expr = _self_corr(f"{a}::DOUBLE") if a == b else _pearson(f"{a}::DOUBLE", f"{b}::DOUBLE")
            rows.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {expr} AS corr FROM train")
    return "\nUNION ALL ".join(rows)


FEATURE_CORR_SQL = (
    "WITH " + SPLIT_CTE + ",\ntrain AS (SELECT * FROM split WHERE split = 'train')\n" + _corr_rows()
)


def _ranked(rows_sql: str, partition: str = "") -> str:
    part = f"PARTITION BY {partition} " if partition else ""
    return (
        f"SELECT *, CAST(row_number() OVER ({part}ORDER BY corr DESC NULLS LAST, feature) AS INTEGER) AS rank\n"
        f"FROM ({rows_sql}) r"
    )


TARGET_CORR_SQL = (
    "WITH " + SPLIT_CTE + ",\ntrain AS (SELECT * FROM split WHERE split = 'train')\n"
    + _ranked(
        "\nUNION ALL ".join(
            [f"SELECT '{c}' AS feature, {_pearson(f'{c}::DOUBLE', 'target_alpha')} AS corr FROM train" for c in _FEATURES]
            + [f"SELECT 'target_alpha' AS feature, {_self_corr('target_alpha')} AS corr FROM train"]
        )
    )
)

# Lag-screen rows: bars with lags of the log return and the next-day excess return.
LAG_FRAME_CTE = r""",
lf1 AS (
  SELECT b.symbol, b.date, b.open, b.high, b.low, b.close, b.volume, m.market_return,
         CASE WHEN b.close / (lag(b.close) OVER w + 1e-9) > 0
              THEN ln(b.close / (lag(b.close) OVER w + 1e-9)) END AS log_ret
  FROM lag_input b LEFT JOIN market m USING (date)
  WINDOW w AS (PARTITION BY b.symbol ORDER BY b.date)
),
lf2 AS (
  SELECT *, log_ret - market_return AS relative_strength FROM lf1
),
lf3 AS (
  SELECT *,
         lead(relative_strength) OVER w AS target_alpha,
         lag(log_ret, 1) OVER w AS lag_logret_1,
         lag(log_ret, 2) OVER w AS lag_logret_2,
         lag(log_ret, 3) OVER w AS lag_logret_3,
         lag(log_ret, 5) OVER w AS lag_logret_5
  FROM lf2
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
lag_rows AS (
  SELECT * FROM lf3
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND market_return IS NOT NULL AND log_ret IS NOT NULL
    AND relative_strength IS NOT NULL AND target_alpha IS NOT NULL
    AND lag_logret_1 IS NOT NULL AND lag_logret_2 IS NOT NULL
    AND lag_logret_3 IS NOT NULL AND lag_logret_5 IS NOT NULL
)"""

LAG_SCREEN_SQL = (
    "WITH " + MARKET_CTE + "," + TRADED_CTE
    + ",\nlag_input AS (SELECT * FROM bars WHERE symbol IN (SELECT symbol FROM traded))"
    + LAG_FRAME_CTE + "\n"
    + _ranked(
        "\nUNION ALL ".join(
            [f"SELECT '{c}' AS feature, {_pearson(c, 'target_alpha')} AS corr FROM lag_rows" for c in _LAG_FEATURES]
            + [f"SELECT 'target_alpha' AS feature, {_self_corr('target_alpha')} AS corr FROM lag_rows"]
        )
    )
)

LAG_SCREEN_BY_SYMBOL_SQL = (
    "WITH " + MARKET_CTE + ",\nlag_input AS (SELECT * FROM bars)" + LAG_FRAME_CTE + "\n"
    + "SELECT symbol, feature, rows, corr, rank FROM ("
    + _ranked(
        "\nUNION ALL ".join(
            f"SELECT symbol, '{c}' AS feature, count(*) AS rows, {_pearson(c, 'target_alpha')} AS corr "
            f"FROM lag_rows GROUP BY symbol"
            for c in _LAG_FEATURES
        ),
        partition="symbol",
    )
    + ") q"
)

UNIVERSE_COVERAGE_SQL = (
    "WITH " + FEATURES_CTE
    + r""",
requested AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
         bool_or(list_name = 'traded') AS on_traded
  FROM ticker_list GROUP BY 1
),
stats AS (
  SELECT symbol, count(*) AS bars,
         count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                            AND close IS NOT NULL) AS complete_bars,
         min(date) AS first_date, max(date) AS last_date, max(fetched_at) AS last_fetched_at
  FROM bars GROUP BY symbol
),
feats AS (SELECT symbol, count(*) AS feature_rows FROM features GROUP BY symbol)
SELECT r.symbol, r.on_traded, coalesce(s.bars, 0) AS bars, coalesce(s.complete_bars, 0) AS complete_bars,
       s.first_date, s.last_date, s.last_fetched_at, coalesce(f.feature_rows, 0) AS feature_rows
FROM requested r LEFT JOIN stats s USING (symbol) LEFT JOIN feats f USING (symbol)"""
)

MERGE_BAR_FILES_SQL = "SELECT date, open, high, low, close, volume, name AS \"Name\" FROM bar_lines"

RUN_HEALTH_SQL = r"""
SELECT run_id, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'error') AS failed,
       CAST(coalesce(sum(rows_written) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS ok_rows,
       min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM (SELECT DISTINCT ON (attempt_id) * FROM fetch_log) a
GROUP BY run_id"""

WALK_FORWARD_SPLIT_SQL = (
    "WITH " + SPLIT_CTE + r""",
sized AS (SELECT *, count(*) OVER (PARTITION BY symbol) AS n FROM split)
SELECT CAST(k AS INTEGER) AS fold, symbol, date, row_no,
       CASE WHEN row_no <= k * n // 5 THEN 'train' ELSE 'test' END AS split
FROM sized, range(1, 5) folds(k)
WHERE row_no <= (k + 1) * n // 5"""
)

FEATURE_DRIFT_SQL = (
    "WITH " + SPLIT_CTE + ",\nvalues_ AS (\n  "
    + "\n  UNION ALL ".join(f"SELECT symbol, split, '{c}' AS feature, {c}::DOUBLE AS x FROM split" for c in _FEATURES)
    + r"""
)
SELECT CASE WHEN grouping(symbol) = 1 THEN 'pooled' ELSE 'symbol' END AS scope,
       CASE WHEN grouping(symbol) = 1 THEN 'ALL' ELSE symbol END AS symbol, feature,
       count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows,
       avg(x) FILTER (WHERE split = 'train') AS train_mean, stddev_pop(x) FILTER (WHERE split = 'train') AS train_std,
       avg(x) FILTER (WHERE split = 'test') AS test_mean, stddev_pop(x) FILTER (WHERE split = 'test') AS test_std
FROM values_ GROUP BY GROUPING SETS ((symbol, feature), (feature))"""
)

# Job name -> reference SQL, for the jobs whose result the SQL states exactly.
DOWNLOAD_PLAN_SQL = (
    "WITH " + BARS_CTE + "," + UNIVERSE_CTE + r""",
have AS (SELECT symbol, date FROM bars WHERE date BETWEEN DATE '2020-12-31' AND DATE '2025-12-31'),
calendar AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM have)),
absent AS (
  SELECT u.symbol, c.date, c.day - row_number() OVER (PARTITION BY u.symbol ORDER BY c.date) AS run
  FROM universe u CROSS JOIN calendar c LEFT JOIN have h ON h.symbol = u.symbol AND h.date = c.date
  WHERE h.date IS NULL
),
runs AS (
  SELECT symbol, min(date) AS window_start, max(date) AS window_end, count(*) AS missing_dates
  FROM absent GROUP BY symbol, run
)
SELECT r.*, (
  SELECT count(DISTINCT attempt_id) FROM fetch_log f
  WHERE f.status = 'ok' AND upper(regexp_replace(f.requested_symbol, '^\s+|\s+$', '', 'g')) = r.symbol
    AND f.window_start <= r.window_start AND f.window_end >= r.window_end
) AS covered_by
FROM runs r"""
)

PEER_BENCHMARK_SQL = (
    "WITH " + SPLIT_CTE + "," + TRADED_CTE + r""",
train AS (SELECT symbol, date, daily_return AS r FROM split WHERE split = 'train'),
alike AS (
  SELECT a.symbol, b.symbol AS peer, corr(a.r, b.r) AS similarity
  FROM train a JOIN traded USING (symbol) JOIN train b ON a.date = b.date AND a.symbol <> b.symbol
  GROUP BY ALL HAVING count(*) >= 252 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
),
peers AS (
  SELECT * FROM alike
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(similarity, 12) DESC, peer) <= 10
),
moves AS (
  SELECT p.symbol, f.date, count(*) AS peers, avg(f.daily_return) AS peer_return
  FROM peers p JOIN features f ON f.symbol = p.peer GROUP BY ALL
)
SELECT s.symbol, s.date, s.daily_return, coalesce(m.peers, 0) AS peers, m.peer_return,
       s.daily_return - m.peer_return AS peer_alpha
FROM split s JOIN traded USING (symbol) LEFT JOIN moves m ON m.symbol = s.symbol AND m.date = s.date
WHERE s.split = 'test'"""
)

REFERENCE_SQL = {
    "download_plan": DOWNLOAD_PLAN_SQL,
    "peer_benchmark": PEER_BENCHMARK_SQL,
    "missing_symbols": MISSING_SYMBOLS_SQL,
    "retry_queue": RETRY_QUEUE_SQL,
    "reconcile_fetch_counts": RECONCILE_FETCH_COUNTS_SQL,
    "market_context": MARKET_CONTEXT_SQL,
    "build_features": BUILD_FEATURES_SQL,
    "lag_screen": LAG_SCREEN_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "scale_features": SCALE_FEATURES_SQL,
    "feature_corr": FEATURE_CORR_SQL,
    "target_corr": TARGET_CORR_SQL,
    "lag_screen_by_symbol": LAG_SCREEN_BY_SYMBOL_SQL,
    "universe_coverage": UNIVERSE_COVERAGE_SQL,
    "walk_forward_split": WALK_FORWARD_SPLIT_SQL,
    "feature_drift": FEATURE_DRIFT_SQL,
    "stream_fetch_monitor": RUN_HEALTH_SQL,
}
