"""Jobs that read from and write to a warehouse.

Every job is idempotent and commits each table atomically, so any failure can be recovered by
rerunning the job. ``as_of`` defaults to the latest bar date, never to the current date.
"""
