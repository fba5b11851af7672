"""Default dates and timestamps for job parameters.

Batch jobs never read the wall clock, so every run is reproducible. These values match the sample
log snapshot; scheduled runs and the CLI pass their own.
"""

from datetime import date, datetime

RUN_DATE = date(2024, 4, 22)
RUN_INSTANT = datetime(2024, 4, 22, 20, 2, 17)
CLOSED_UNTIL = datetime(2024, 4, 22, 20, 30)
REPLAY_UNTIL = datetime(2024, 4, 22, 22)
ANALYSIS_DATE = date(2024, 3, 27)
