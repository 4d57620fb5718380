"""basketlens: customer loyalty analytics on Spark.

From receipts, loyalty cards, a product catalogue and store price lists the
library builds four analytical tables (purchase history, purchase periods,
customers and customer x product-group metrics) and three kinds of
personalised offer.  Every job is a DataFrame transformation; nothing is
collected to the driver beyond scalars and bounded lookup tables.
"""

from basketlens.tables import Tables, read_tables

__all__ = ["Tables", "read_tables"]
