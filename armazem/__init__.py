"""Spark-native loader and analytics for a retailer's dimensional warehouse.

The package turns three raw sources (an online shop database, store-sales CSV
exports and review documents) into a constellation of conformed dimensions and
two fact tables, with stable surrogate keys, a quarantine of rejected rows and
text features for reviews, then answers the reports the warehouse exists for.

Layout:

* ``functions``  column expressions (cleaning, parsing, labels)
* ``sources``    readers, the store CSV parser and the warehouse sinks
* ``operators``  DataFrame -> DataFrame building blocks (identity, merges,
                 quality rules, text mining, sketches)
* ``plans``      dimension and fact builders, the load cycle and reports
* ``streaming``  Structured Streaming jobs over the change feeds
"""

__version__ = "0.1.0"
