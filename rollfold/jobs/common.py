"""Shared settings of the jobs: the business period and the clock values they run at."""

from __future__ import annotations

import datetime as dt

# Business period of the summary tables.
PERIOD_START = dt.datetime(2023, 10, 1)
PERIOD_END = dt.datetime(2024, 4, 1)
# Clock of the scheduled refresh and the checkpoint it starts from.
REFRESH_NOW = dt.datetime(2024, 3, 31, 12, 0)
START_CHECKPOINT = dt.datetime(2023, 9, 30)
# End of a window that ends with the calendar month, worked out from its start.
NEXT_MONTH = "trunc(add_months(:lo, 1), 'MONTH')"
