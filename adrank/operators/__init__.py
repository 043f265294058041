"""DataFrame transformations for counting, active-advertiser filtering, ranking and joins.

Events may be heavily skewed by advertiser, product or day. They are therefore pre-aggregated before
shuffling, and no operator sends all of an advertiser's rows to a single task.
"""
