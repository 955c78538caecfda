"""alphaloom: equity research on daily price bars, as Spark DataFrame jobs.

The package turns landed quote files into a consolidated bar table, derives an
equal-weight market benchmark and a bull/bear regime, builds per-ticker
features, trains paired classifiers and regressors with ``pyspark.ml``, turns
their scores into long/flat signals and reports cost-adjusted portfolio
results, diagnostics and ablations.  Every step is a ``DataFrame -> DataFrame``
function keyed by ticker (and model), so one plan serves five tickers or fifty
thousand.

Sub-packages:

* ``sources``   - fixed-schema readers and writers of the landed tables.
* ``functions`` - reusable column expressions (symbols, dates, signals, maths).
* ``operators`` - the table operators (consolidation, market, features,
  splits, backtests, metrics, models).
* ``plans``     - whole jobs that read a folder of tables and return results.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

from alphaloom.schema import BASIC_FEATURES, FULL_FEATURES

__all__ = ["BASIC_FEATURES", "FULL_FEATURES"]
