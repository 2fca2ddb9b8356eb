"""shelfwise: lending-library analytics on Spark.

Reports, ingestion jobs and streaming jobs over a library network's catalog
(authors, books), members, loans export, loan event feed and member change log.
Every job is a function that builds a Spark plan from DataFrames; callers decide
when to run it and where the result goes.
"""

__version__ = "0.1.0"
