"""loginlens: experiment and login-funnel analytics on event logs, built on Spark.

The library turns a raw event log and a checkout report into a daily A/B report on a
login page: which experiment arm each checkout attempt (a *context*) was in, how far it
got through login and with which credential type, what the authentication, signup and
checkout outcomes were, and how many contexts fall into each segment. Every job is a
composition of Spark DataFrame operators; no step collects unbounded data on the driver.

Subpackages:

* ``functions`` - column expressions (payload and JSON extraction, time keys, predicates).
* ``operators`` - reusable table operations (top-1 per key, joins, key checks, sketches).
* ``sources`` - table readers with explicit schemas, ingestion and history-table writers.
* ``plans`` - the analytics themselves: staging, exposure, funnel, outcomes, facts, reports.
* ``streaming`` - Structured Streaming versions of ingestion and live counts.
"""

__version__ = "0.1.0"
