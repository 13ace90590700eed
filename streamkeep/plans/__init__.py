"""Jobs of ``(spark, folder)``: read the pipeline's tables from ``folder`` and run one query.

``folder`` holds the tables as ``<name>.parquet``: ``api_responses``,
``ingest_runs``, ``topic_records``, ``created_users`` and ``metric_samples``.
"""
