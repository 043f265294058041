"""Daily product recommendations for advertisers, computed with Spark.

Two models rank products per advertiser and day from ad event and page view logs: ``top_ctr``
(clicks per impression) and ``top_product`` (views). The ranked lists are loaded into serving
tables with one week of retention and queried from there.
"""

__version__ = "0.1.0"
