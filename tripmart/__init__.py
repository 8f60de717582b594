"""tripmart: a monthly taxi-trip batch job on Spark.

Raw monthly trip files are loaded into a month-partitioned bronze table, gated
by distribution checks, cleaned into silver trips and modelled as a star
schema (one fact, four dimensions) that is tested with key and relationship
checks and queried by reports.  Every step is a DataFrame operator built from
Spark's own expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
