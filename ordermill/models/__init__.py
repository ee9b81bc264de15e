"""Forecasting and ML models. Each is a function over DataFrames with a corresponding query."""

from datetime import date

# The queries train on orders before this date and hold out the rest for evaluation.
HOLDOUT_START = date(2024, 2, 1)
