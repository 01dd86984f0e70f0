"""Jobs and query entry points over a folder of raw tables.

Every public function here takes ``(spark, root)`` and returns a DataFrame;
the ``run_*`` functions are the writing jobs behind them.
"""
