"""logwarden: security-log analytics on Spark.

Detectors for brute force, credential stuffing and spraying, account takeover,
new devices, addresses and endpoints, API abuse, error and latency anomalies,
privileged and critical audit actions, and audit-trail gaps; plus jobs that
load, validate, lay out and stream the security tables.  Every detector is a
plain DataFrame function evaluated at an explicit instant ``as_of``.
"""

__version__ = "0.1.0"
