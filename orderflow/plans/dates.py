"""Business dates used by the predefined jobs. The underlying functions accept any date."""

from datetime import date, datetime

# Reference time for retention and recency calculations.
REPORTING_TIME = datetime(2025, 3, 10)

# Start of the period covered by the warehouse.
WAREHOUSE_START = datetime(2024, 9, 1)

# The as-of time for reconstructing order state, and the month to reload.
YEAR_START = datetime(2025, 1, 1)
RELOADED_MONTH = 202501

# Train/test cutoffs: models are trained on data before these dates and evaluated on the rest.
MODEL_CUTOFF = datetime(2025, 2, 1)
FORECAST_START = date(2025, 2, 10)
