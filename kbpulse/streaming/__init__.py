"""Incremental maintenance of the newest state from the metric history read
as a stream: latest reading per series, daily closes, the account summary and
data-quality counters. Each job checkpoints its progress (Spark's offset and
commit logs, plus its state store) and writes its results so that a replayed
micro-batch changes nothing: keyed newest-row tables as an append-only change
log with compaction (``ranked``), account- and day-sized tables as one
committed version per micro-batch (``store``)."""
