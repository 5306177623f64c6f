"""commerce_lake: a Spark-native medallion lakehouse for marketplace order data.

Raw order, item, payment, review, customer, product, seller and geolocation
tables are copied into a bronze layer, cleaned into silver tables and rolled
up into gold marts by customer location and purchase month.  Every
transformation is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and plans joins and aggregations for cluster scale.
"""

__version__ = "0.1.0"
