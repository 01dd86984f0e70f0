"""barvault: a Spark-native warehouse for daily market data.

The library ingests daily price bars from landed provider replies, moves a
legacy bar store into canonical tables behind reconciliation gates, audits
tables against their declared contracts, merges corporate-event reports into
events, keeps portfolios and watchlists, and screens dividend stocks.

Every operator is a function from DataFrames to DataFrames; only the jobs in
``barvault.plans`` and ``barvault.streaming`` run actions or write data.
"""

__version__ = "0.1.0"
