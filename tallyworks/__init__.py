"""Invoice-operations analytics for an accounts-payable office, written for Apache Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources`` file
readers and the warehouse, ``plans`` the runnable reports and jobs, and ``streaming`` their
incremental counterparts.
"""

__version__ = "0.1.0"
