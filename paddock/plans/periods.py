"""The study's calendar: where history starts and how the two periods split."""

import datetime as dt

# Results on or before this day are not used at all.
HISTORY_START = dt.date(2020, 6, 1)
# The later period starts on this day (inclusive); the model is fitted on it.
LATER_FROM = dt.date(2021, 11, 1)
# The earlier period lies strictly between these days; it is scored.
EARLIER_AFTER = dt.date(2021, 1, 1)
EARLIER_BEFORE = dt.date(2021, 11, 1)
