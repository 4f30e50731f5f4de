"""Default markets and dates for jobs."""

from datetime import date, datetime, timezone

# The two markets being compared, and their currencies.
MARKET_CURRENCIES = {"USA": "USD", "UAE": "AED"}

# Reporting date of a run. The CLI defaults to today instead.
RUN_DATE = date(2026, 3, 1)

# Date of the run that ingests the pages fetched since RUN_DATE.
COLLECTION_DATE = date(2026, 3, 4)

# Last date of prices included in forecast training data.
FORECAST_CUT_OFF = date(2026, 2, 22)

# Last date of the initial load. Later rows are loaded incrementally and are unseen by fitted models.
INITIAL_LOAD_END = date(2026, 1, 31)

# Batches saved at or after this timestamp belong to the incremental load.
INCREMENT_START = datetime(2026, 2, 1, tzinfo=timezone.utc)

# Last date of result cards included in the match model's training data.
CARD_TRAINING_END = date(2026, 2, 14)

# Lookback period for a report's price history, in days before the report date.
HISTORY_DAYS = 30
