"""Dates and parameters for the predefined queries. Jobs and operators take all of them as arguments."""

from datetime import UTC, date, datetime

from tidegauge.periods import ONE_DAY, TimeBuckets, DateRange

NOW = datetime(2023, 7, 30, 18, 7, tzinfo=UTC)
RUN_DATE = NOW.date()

# All complete days and closed 15-minute buckets since the start of the logs.
HISTORY = DateRange(date(2023, 6, 3), RUN_DATE - ONE_DAY)
HISTORY_BUCKETS = TimeBuckets.closed(HISTORY.first, NOW)

DASHBOARD_LINK = "/dashboards/live"
SEED = 1

# Arms are given as (control, treatment).
AA_WEEK = DateRange(date(2023, 6, 23), date(2023, 6, 29))
AA_ARMS = (2, 3)
AB_WEEK = DateRange(date(2023, 6, 30), date(2023, 7, 6))
AB_ARMS = (1, 2)
SECOND_AB_ARMS = (0, 3)

AD_BURST_DAY = date(2023, 7, 13)
FLASH_MOB = DateRange(date(2023, 7, 14), date(2023, 7, 20))
BEFORE_FLASH_MOB = DateRange(HISTORY.first, FLASH_MOB.first - ONE_DAY)
DROP_DAY = date(2023, 7, 22)
DAY_BEFORE_DROP = DROP_DAY - ONE_DAY

FORECAST_CUTOFF = date(2023, 6, 30)
FORECAST_DAYS = 30
