"""Default parameters of the forecasting calendar and the monitoring policy.

Every job takes these as keyword arguments; the defaults describe the
historical replay the project was designed around (three months of trips,
a training cutoff at the end of January's fourth week, a scoring period after
it).
"""

from __future__ import annotations

import datetime as dt

# Target borough, matched case-insensitively and without trimming.
BOROUGH = "manhattan"

# Replay calendar: history start and end (inclusive days).
HISTORY_START = dt.date(2025, 1, 1)
HISTORY_END = dt.date(2025, 3, 31)
# Last day included in the training snapshot.
TRAINING_CUTOFF = dt.date(2025, 1, 26)
# First and last day of the scoring (serving) period.
SCORING_START = dt.date(2025, 1, 27)
SCORING_END = dt.date(2025, 3, 31)
# Months prepared from the monthly source.
SOURCE_MONTHS = ("2025-01", "2025-02", "2025-03")

# First days of the periods between refits in walk-forward validation; the last one ends with the scoring period.
REFIT_DATES = tuple(SCORING_START + dt.timedelta(weeks=2 * i) for i in range(5))

# Calendar days held out for validation at the end of a snapshot.
VALIDATION_DAYS = 5

# Feature definitions: lags and trailing means, in hours (rows on a dense grid).
LAG_HOURS = (1, 2, 3, 24, 168)
ROLLING_HOURS = (3, 6, 24)
HISTORY_HOURS = 168

# Monitoring policy.
RECENT_LIMIT = 500
MIN_SAMPLES = 100
DEGRADATION_MULTIPLIER = 1.25
CHAMPION_ALIAS = "champion"
CHALLENGER_ALIAS = "challenger"

# Service paths known to the scoring service; anything else is reported as 'other'.
KNOWN_PATHS = ("/health", "/model-info", "/predict", "/metrics", "/docs", "/openapi.json")
PREDICT_PATH = "/predict"

# Latency histogram upper bounds in seconds (the service's bucket layout), +Inf last.
LATENCY_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0)

# Prediction-value histogram upper bounds, +Inf last.
PREDICTION_BUCKETS = (0.0, 10.0, 25.0, 50.0, 100.0, 200.0, 400.0, 800.0, 1600.0)

# Boosted-tree presets: (learning_rate, max_iter, max_leaf_nodes, l2_regularization).
BOOSTING_PRESETS = {
    "compact": (0.1, 100, 15, 1.0),
    "balanced": (0.05, 200, 31, 0.1),
    "slow-learning": (0.03, 300, 31, 1.0),
}
DEFAULT_PRESET = "balanced"
BASELINE_NAME = "naive_24h"
CANDIDATE_NAME = "candidate"
SEED = 42

# Wall-clock zone of naive timestamps (pickups, targets).
LOCAL_TIME_ZONE = "America/New_York"
