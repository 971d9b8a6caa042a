"""skyledger: a Spark-native weather observation warehouse.

Landed weather API responses are validated and flattened into a staging
table, merged into a star schema (city and condition dimensions, an
observation fact and an observation-to-condition bridge) and summarised into
daily, rolling and trend marts.  Every step is a DataFrame transform, so the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
