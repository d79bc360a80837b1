"""Row predicates shared by the detectors.

Value tests are exact: ``event_type`` must equal ``'login'`` (``'LOGIN'`` is not a
login), and a NULL ``success`` is neither a failure nor a success.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP statuses counted as authentication or authorisation denials.
DENIAL_STATUSES = (401, 403)

# Audit actions of the check pack's privileged-actions list.
PRIVILEGED_ACTIONS = ("role_change", "permission_granted", "admin_enabled", "user_deleted", "export_data")

# Audit actions of the anomaly pack's critical-actions list.  It names user
# deletion ``delete_user`` where the privileged list says ``user_deleted``.
CRITICAL_ACTIONS = ("delete_user", "role_change", "export_data")

# Path patterns of sensitive endpoints, matched ignoring case; ``%`` is any text.
SENSITIVE_PATH_PATTERNS = ("/admin%", "%/export%", "/users%")


def is_login() -> Column:
    return F.col("event_type") == F.lit("login")


def is_failed_login() -> Column:
    return is_login() & (F.col("success") == F.lit(False))


def is_successful_login() -> Column:
    return is_login() & (F.col("success") == F.lit(True))


def is_denied() -> Column:
    return F.col("status_code").isin(*DENIAL_STATUSES)


def is_server_error() -> Column:
    return F.col("status_code") >= F.lit(500)


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def matches_any(col: Column, patterns) -> Column:
    """``col ILIKE p`` for any pattern; NULL never matches."""
    cond = None
    for pattern in patterns:
        term = col.ilike(pattern)
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(False)
