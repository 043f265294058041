"""Queries against the serving tables.

Functions here take a mapping from model name to that model's stored rows, as returned by
``ServingStore.read()``. The tables have no primary key, and rows are not deduplicated unless a
function says otherwise.
"""
