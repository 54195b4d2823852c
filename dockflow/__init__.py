"""dockflow: delivery-note reconciliation and logistics analytics on Spark.

The package prepares ERP feeds (latest EDI message per note, supplier and
customer labels, purchase dispatch advices), reconciles delivery notes with
dispatch advices, computes operational analytics, resolves machine-read
fields against master data and applies audited bulk changes.  Everything is
expressed with the DataFrame API so that Catalyst plans and distributes it.

Layout:

* ``sources``   reading tables and feeds (Parquet, JDBC, page files)
* ``functions`` column expressions and the one vectorised similarity score
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     whole jobs that read a table folder and return a result
* ``streaming`` Structured Streaming versions of the scheduled jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
