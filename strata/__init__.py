"""strata: a PySpark lakehouse for phone-listing analytics.

Bronze feeds are cleaned into silver snapshots, typed into gold tables and
served to a question-answering front end that turns model-written SQL into
Spark queries.  Every job is a DataFrame plan: paths, run dates and models
are arguments, and nothing heavy happens at import time.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
