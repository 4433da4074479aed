"""Ready-made queries, each a function of a session and a data folder.

The folder holds ``<table>.parquet`` exports or is the root of a warehouse, and is never changed. A
query that runs a job gives it a fresh warehouse in the session's shared scratch folder, which starts
from that data. To keep a job's tables, run the job on a warehouse of your own.
"""
