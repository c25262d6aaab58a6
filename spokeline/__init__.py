"""spokeline: bike-share analytics on Spark.

Station feeds are parsed, windowed and landed with Structured Streaming; trip
history is loaded from CSV, keyed and modelled into a station dimension and a
priced fact table; pricing plans keep type-2 history; data checks report
violations; and a set of batch and streaming reports answer questions about
demand and availability.

Every job is a function from DataFrames (or a table folder) to a DataFrame,
built from Spark SQL expressions so that Catalyst plans the work.
"""

__all__ = ["config", "schemas"]
