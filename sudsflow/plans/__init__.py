"""Table jobs of the raw, silver, rules and gold layers, reports and audits.

Each job is a function from DataFrames to a DataFrame.  Entry points taking
``(spark, folder)`` (``silver_sales``, ``gold_ledger``, ``store_daily_revenue_query``
...) read the landed tables of a folder and run the whole chain up to that table.
"""
