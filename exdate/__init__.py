"""Corporate-action processing for daily stock prices, on Spark.

There are three core jobs: *adjust* removes the mechanical price drop caused by dividends and bonus
shares from returns, *audit* detects actions missing from the records, and *refresh* merges vendor
downloads into the recorded history.
"""

__version__ = "0.1.0"
