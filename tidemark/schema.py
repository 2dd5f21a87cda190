"""Column vocabulary of the daily market panel.

A history row carries categorical flags, anonymous numeric features and three
labels for one (series, trading day). The lists below are the canonical column
names every job refers to.
"""

from __future__ import annotations

KEYS = ("series_id",)
TIME = "date_id"

# Categorical 0/1 flags, stored as integers.
D_COLUMNS = tuple(f"D{k}" for k in range(1, 10))

# The 43 numeric feature columns, by family: E, I, M, P, S, V.
E_COLUMNS = tuple(f"E{k}" for k in range(1, 21))
FEATURE_COLUMNS = (
    E_COLUMNS
    + ("I1", "I2", "I5", "I7", "I9")
    + ("M1", "M3", "M11", "M12")
    + ("P6", "P8", "P9", "P10", "P11", "P12", "P13")
    + ("S1", "S2", "S3", "S4", "S5", "S11")
    + ("V2",)
)

# The day's labels: return to the next day, the risk-free rate, and the excess.
RETURN = "forward_returns"
RATE = "risk_free_rate"
EXCESS = "market_forward_excess_returns"
LABELS = (RETURN, RATE, EXCESS)

# Serving rows show yesterday's labels under these names.
LAGGED_LABELS = tuple(f"lagged_{c}" for c in LABELS)

# Columns a feature list may name (categoricals and numeric features).
NAMEABLE_COLUMNS = D_COLUMNS + FEATURE_COLUMNS

HISTORY_COLUMNS = (
    ("series_id", "market", "date_id", "loaded_at") + D_COLUMNS + FEATURE_COLUMNS + LABELS
)

SERVING_COLUMNS = (
    ("series_id", "date_id", "arrival_id", "arrived_at")
    + D_COLUMNS
    + FEATURE_COLUMNS
    + ("is_scored",)
    + LAGGED_LABELS
)

# Model-bank families and their weights in the tail-risk blend.
FAMILIES = ("alpha", "beta", "gamma")
