"""Reporting period and model versions used by the predefined queries.

Only the ``queries`` modules read these values. Operators and jobs take theirs as arguments.
"""

from datetime import date, datetime, timezone

PERIOD_START = date(2025, 1, 1)
OBSERVED_THROUGH = date(2025, 6, 30)
RUN_TIME = datetime(2025, 6, 30, 12, tzinfo=timezone.utc)

VALIDATION_START = date(2025, 5, 5)
TEST_START = date(2025, 6, 2)
REFRESH_MONTH = date(2025, 7, 1)
BACKTEST_MONTHS = (date(2025, 4, 1), date(2025, 5, 1), date(2025, 6, 1))
SERVING_DAY = date(2025, 6, 25)

EXPERIMENT = "retention"
EXPERIMENT_START = date(2025, 5, 1)

CHAMPION_MODEL = "v2.0.0"
CHALLENGER_MODEL = "v2.1.0"
LAB_MODEL = "lab-1"
UNTRAINED_LAB_MODEL = "lab-init"
