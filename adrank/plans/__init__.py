"""Batch jobs that write data: the daily refresh, ingestion, exports and table maintenance.

Every job is idempotent and safe to retry after a failure.
"""
