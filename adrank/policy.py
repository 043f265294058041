"""Business rule constants, used as job defaults."""

from datetime import date

# Maximum number of products in a recommendation list.
LIST_LENGTH = 20

# Serving table retention period, counted back from the day before the run.
RETENTION_DAYS = 7

# Lookback window for history requests. One day longer than the retention period, so that responses
# cover a full week both before and after the daily run.
HISTORY_DAYS = 8

# Default watermark for an empty serving table. Excludes invalid dates caused by incorrect clocks.
LOAD_FLOOR = date(2024, 4, 1)

# Hour (UTC) at which the daily run loads the previous day.
RUN_HOUR = 16
