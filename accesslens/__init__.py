"""accesslens: web-server access-log analytics on Spark.

Raw log lines become typed request events (``operators.parse``), which feed the reports:
most active hosts, bandwidth per resource, busiest clock hours, busiest sliding windows to the
second, and the requests a failed-login lockout would block. Every operator is a plain
``DataFrame -> DataFrame`` function, so reports compose with ``DataFrame.transform`` and run
distributed; the sliding-window and lockout reports also run on Structured Streaming
(``streaming``). ``plans`` holds the end-to-end jobs.
"""

__version__ = "0.1.0"
