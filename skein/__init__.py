"""skein: table and stream operators for a Spark job server's data work.

Every operator is a plain function over DataFrames that composes with
``DataFrame.transform``; every report is a function ``(spark, folder)`` that
reads the server's tables from ``folder`` and returns a lazy DataFrame.
Planning and execution are left to Spark.
"""

__version__ = "0.1.0"
