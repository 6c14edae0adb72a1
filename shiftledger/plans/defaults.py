"""Default parameters for the predefined queries."""

from datetime import datetime, time, timedelta

from shiftledger.functions.shifts import DEFAULT_BREAKS, Break

# End of the reporting period, used as the current time for open runs.
AS_OF = datetime(2024, 1, 31)

# Training cutoff: models train on data before the period's last week and predict that week.
LEARN_UNTIL = AS_OF - timedelta(weeks=1)

# Maximum size in bytes of each part of a multipart report.
MAX_PART_BYTES = 8192

# The first plant's lines, shown side by side in the off-time overview.
OFF_TIME_LINES = ("1", "2", "8", "9")

# Break schedule for on-demand reports: the default breaks, followed by a third break per shift.
ON_DEMAND_BREAKS = (
    *DEFAULT_BREAKS,
    Break(1, time(2, 15), 15),
    Break(2, time(14, 30), 15),
    Break(3, time(18, 15), 15),
)
