"""Structured Streaming jobs that update warehouse tables as files land.

Corrections and late messages must be applied however late they arrive, so a watermark could never evict
these jobs' state. State is stored in date-partitioned files instead: each micro-batch reads only the affected
dates and recomputes only its own keys. The daily bars job also keeps each symbol's last few days in
Spark's state store. Batches are idempotent, so replaying one after a restart changes nothing.
"""
