"""End-to-end loads: staging, the four star loads, the keyed-table load and the mart build.

Pipelines take input and output locations as arguments (any Hadoop-compatible path) and
write Parquet. Merges never overwrite a table they are reading: the merged result is
checkpointed to the session's checkpoint folder first, which also cuts its lineage.
"""
