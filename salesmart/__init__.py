"""A sales warehouse for an online marketplace, built on Spark.

Order messages and CSV files are ingested into bronze, enriched into silver and modelled as a gold
star schema. The warehouse feeds dashboards, revenue forecasting, customer segmentation and anomaly
detection.
"""

__version__ = "0.1.0"
