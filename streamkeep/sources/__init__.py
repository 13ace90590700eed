"""Readers and writers: Parquet tables, the topic (files or Kafka) and the profile API."""
