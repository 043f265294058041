"""Reports on the event logs: data quality, traffic, alternative rankings and model comparison.

Unless documented otherwise, functions ignore events with a null or empty field and deduplicate
the active advertiser list.
"""
