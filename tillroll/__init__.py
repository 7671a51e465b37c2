"""tillroll: retail sales analytics on Spark DataFrames.

Loads a retailer's daily sales and item catalog into a partitioned Parquet
warehouse and computes inventory classes (ABC/XYZ), daily reports, price
rankings and distributions, revenue timelines and seasonal profiles.

Every analysis is a function from DataFrames to a lazy DataFrame built from
Spark's own SQL functions, so Catalyst plans it and it runs on a cluster.
"""

__version__ = "0.1.0"
