"""Date constants used by the queries. Exports contain CDC data starting on 2026-01-01."""

from datetime import date, datetime

# Incremental jobs are replayed with runs at the start of these weeks, then a final run on all rows.
SECOND_WEEK_START = datetime(2026, 1, 8)
THIRD_WEEK_START = datetime(2026, 1, 15)
RUN_CUTOFFS = (SECOND_WEEK_START, THIRD_WEEK_START, None)
BATCH_PERIODS = (
    (None, SECOND_WEEK_START),
    (SECOND_WEEK_START, THIRD_WEEK_START),
    (THIRD_WEEK_START, None),
)

CAPTURE_START = datetime(2026, 1, 1)
LAST_RAW_DAY = date(2026, 1, 20)
RAW_END = datetime(2026, 1, 21)
BACKFILL_DAY = date(2026, 1, 22)
FIRST_ON_TIME_UPLOAD_DAY = date(2026, 1, 23)
LANDING_OUTAGE = datetime(2026, 1, 27)
SOURCE_EXPORTED_AT = datetime(2026, 1, 29)
LATER_SHIFTS = (datetime(2026, 1, 29, 8), datetime(2026, 1, 29, 16))

STATEMENT_AS_OF = datetime(2026, 1, 12)
RISK_TRAINED_AT = datetime(2026, 1, 13)
FORECAST_TRAINING_START = datetime(2026, 1, 2)
FORECAST_START = datetime(2026, 1, 16)
FORECAST_END = datetime(2026, 1, 20)
