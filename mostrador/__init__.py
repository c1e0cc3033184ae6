"""mostrador: commerce analytics and forecasting on Spark.

Turns marketplace order exports into daily units and revenue per store and
product, keeps the stored daily tables up to date, and computes calendar
roll-ups, weekly KPIs, return on ad spend, forecasts and cash-flow
projections.  Every operator is a lazy ``DataFrame -> DataFrame``
transformation keyed by ``store_id`` so one job serves many stores.
"""

__version__ = "0.1.0"
