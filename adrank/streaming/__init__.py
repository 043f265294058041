"""Structured Streaming versions of the daily job's stages, and real-time monitors.

Each ``start_*`` function starts a job that stores its checkpoint and tables under one ``path``,
and returns the running query. Restarting with the same path resumes the job with exactly-once
semantics. By default a job processes the available data and stops; if ``every`` sets a trigger
interval, such as ``"5 minutes"``, it keeps running.

Events may arrive arbitrarily late, so a watermark cannot safely evict per-product state. That state
is stored in date-partitioned tables instead, and each batch reads only the partitions it affects.
"""
