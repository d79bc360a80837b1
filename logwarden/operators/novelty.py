"""First-seen keys: values used in a recent window and never before it.

History grows without bound, so it is never deduplicated whole.  Only history
rows whose key also occurs in the window survive a semi-join (see
``anti_join_reduced``) and are deduplicated; the window's keys are then
anti-joined to them.  A NULL in any key part matches nothing, so such a key is
always new.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.timeutil import before_window, in_window
from logwarden.operators.joins import anti_join_reduced


def new_keys(
    events: DataFrame,
    keys: Sequence[str],
    as_of: datetime,
    lookback: timedelta,
    time_col: str = "event_time",
    last_seen: str | None = None,
) -> DataFrame:
    """Distinct ``keys`` with a row in the window and none in history.

    ``events`` must already be restricted to the kind of row that counts (for
    example successful logins).  With ``last_seen`` set, each key also gets the
    latest time it was used inside the window.
    """
    keys = list(keys)
    recent = in_window(events, as_of, lookback, time_col)
    history = before_window(events, as_of, lookback, time_col)
    if last_seen:
        recent_keys = recent.groupBy(*keys).agg(F.max(time_col).alias(last_seen))
    else:
        recent_keys = recent.select(*keys).distinct()
    return anti_join_reduced(recent_keys, history.select(*keys), keys, left_unique=True)
