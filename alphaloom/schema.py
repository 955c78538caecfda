"""Fixed schemas and shared constants.

Every table is read with an explicit schema; nothing is inferred.
"""

from pyspark.sql import types as T

# Landed bar lines: one row per line of a downloaded per-ticker file.
BAR_LINES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# One row per download attempt (run x requested ticker).
FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("requested_symbol", T.StringType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("error_text", T.StringType()),
    ]
)

# Hand-maintained ticker lists: 'universe' (download) and 'traded' (model).
TICKER_LIST_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("added_on", T.DateType()),
        T.StructField("note", T.StringType()),
    ]
)

# Registry of classifier/regressor pairs, in comparison order.
MODEL_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("pair_order", T.LongType()),
        T.StructField("pair_name", T.StringType()),
        T.StructField("classifier", T.StringType()),
        T.StructField("regressor", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "bar_lines": BAR_LINES_SCHEMA,
    "fetch_log": FETCH_LOG_SCHEMA,
    "ticker_list": TICKER_LIST_SCHEMA,
    "model_pairs": MODEL_PAIRS_SCHEMA,
}

# Columns of a consolidated bar, in output order.
BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]
BARS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("n_lines", T.LongType()),
    ]
)
BARS_COLUMNS = BARS_SCHEMA.names
PRICE_COLUMNS = ["open", "high", "low", "close"]

# The ten model features, in the order models see them.
FULL_FEATURES = [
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

# The reduced feature set of the basic-feature ablation.
BASIC_FEATURES = ["volume", "lag_logret_1", "lag_logret_2", "lag_logret_3", "lag_logret_5"]

# Lags of the log return used as features.
LAGS = (1, 2, 3, 5)

FEATURE_COLUMNS = [
    "symbol",
    "date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "market_return",
    "market_regime",
    "daily_return",
    "log_ret",
    "volatility_20",
    "bb_width",
    "relative_strength",
    "target_alpha",
    "target_cls",
    "lag_logret_1",
    "lag_logret_2",
    "lag_logret_3",
    "lag_logret_5",
]

# Guard added to denominators, as in the research definitions.
EPS = 1e-9

# Trading periods per year used to annualise.
PERIODS_PER_YEAR = 252

# Default backtest settings: regime thresholds, cost per side, split fractions.
BULL_THRESHOLD = 0.50
BEAR_THRESHOLD = 0.55
COST_PER_SIDE = 0.001
TRAIN_FRACTION_NUM, TRAIN_FRACTION_DEN = 4, 5  # first 80% of rows train
TAIL_FRACTION_NUM, TAIL_FRACTION_DEN = 1, 5  # last 20% of rows backtest
ROLLING_WINDOW = 20
