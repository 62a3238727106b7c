"""tickerflow: stock-market news, price and earnings analytics on Spark.

Every job is a DataFrame-to-DataFrame function over long tables keyed by
`stock`, so one plan covers the whole market at once.
"""

__version__ = "0.1.0"
