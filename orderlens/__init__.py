"""orderlens: retail order analytics on Spark.

Cleans landed order-line files, derives calendar, delivery, margin and stock-out
features, publishes a star schema, answers planning questions (growth,
seasonality, top products, late shipments), forecasts monthly sales, trains a
random-forest sales model and builds KPI and dashboard tables.  Every step is a
DataFrame transformation, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
