"""tidewater: change-data-capture analytics on Apache Spark.

Retail sale changes arrive as JSON envelopes ``{op, before, after}``. The
library turns them into an append-only bronze change log, merges the log in
source order into a current-state silver table (tombstones included), and
keeps per-customer and per-day gold metrics exact under updates, moves and
deletes. Every step is a DataFrame function, so batch jobs and Structured
Streaming jobs share one implementation.
"""

__version__ = "0.1.0"
