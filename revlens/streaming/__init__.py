"""Structured Streaming jobs over arriving dump lines and reviews.

Sources are folders that new Parquet files land in.  Each job keeps its
progress and state in a checkpoint folder on shared storage and writes through
an exactly-once sink (the Parquet file sink, or a batch-id-keyed commit in
``foreachBatch``), so a job stopped at any point and started again on the same
checkpoint neither loses nor repeats output.
"""
