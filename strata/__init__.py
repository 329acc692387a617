"""Layered (bronze, silver, gold) retail data processing on Apache Spark.

The package turns CSV deliveries in a landing zone into raw tables with lineage
(bronze), typed, de-duplicated tables with type-2 history (silver), and a sales
fact with daily reports (gold).  Every transformation is a DataFrame function
that Catalyst plans and Spark runs in parallel; only the file listing and the
table commits touch the driver.
"""

__version__ = "0.1.0"
