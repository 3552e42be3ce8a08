"""railpulse: transit reliability analytics on Apache Spark.

The library turns landed feed pulls (service alerts, routes, gate entries and
weather observations) into stage, bronze, silver and gold tables, and computes
reliability and ridership measures from them. Every public function takes and
returns Spark DataFrames, so the work runs on the cluster; only one-row
parameters (such as the instant a refresh runs at) are read on the driver.
"""

__version__ = "0.1.0"
