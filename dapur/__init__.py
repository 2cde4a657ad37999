"""Restaurant point-of-sale analytics on Spark.

Typed scans of the point-of-sale tables (``dapur.sources``), shared column
expressions (``dapur.functions``), DataFrame-to-DataFrame operators for
reports, screens, batch changes and audits (``dapur.operators``), whole
request and load jobs (``dapur.plans``) and Structured Streaming jobs over
the order change log (``dapur.streaming``).
"""

__version__ = "0.1.0"
