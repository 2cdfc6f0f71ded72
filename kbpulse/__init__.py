"""kbpulse: knowledge-base health analytics on Spark.

Computes, from a history of content-quality metric readings and daily
customer and brand snapshots, the newest state of every series, account and
brand rollups, portfolio KPIs, daily trends, faceted account search, report
tables, data-quality diagnostics and streaming maintenance of the same state.
Every query is a lazy DataFrame transformation; see ``kbpulse.jobs`` for the
ready-to-run form of each one.
"""

__version__ = "0.1.0"
