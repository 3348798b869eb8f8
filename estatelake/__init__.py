"""estatelake: a Spark-native lakehouse for property-sales data.

Raw inputs land in a bronze layer with audit columns, are cleaned into
one row per key and joined into a transaction fact (silver), checked for
quality, and summarised into KPI tables (gold).  Every step is a plain
DataFrame-to-DataFrame function built from Spark's own operators, so
Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
