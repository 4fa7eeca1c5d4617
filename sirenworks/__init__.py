"""sirenworks: emergency-dispatch analytics on Apache Spark.

The package loads fire-department dispatch records (one row per unit sent to a
call), manages the tables, views and caches that hold them, and answers
questions about call types, response delays, places and time through
DataFrame functions that Spark plans and runs at scale.

Layout:
  schema      the 28-column data model
  functions/  column expressions: strict dates, names, locations
  sources/    table readers, CSV feed parsing and loading jobs
  operators/  catalog lifecycle and reusable relational building blocks
  plans/      the analyses, each a DataFrame-to-DataFrame function
  streaming/  Structured Streaming jobs over arriving records
"""

__all__ = ["schema"]
