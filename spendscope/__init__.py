"""Payment-card spend, campaign and churn analytics on Apache Spark.

Subpackages, from the lowest layer to the highest:

* ``functions``  column expressions: ratios, rounding, bands, calendar fields
* ``operators``  DataFrame-to-DataFrame transformations and reports
* ``sources``    readers and writers for Parquet, CSV, JDBC and versioned tables
* ``churn``      churn model features, training, persistence and scoring
* ``forecasts``  spend forecasting and campaign response models
* ``streaming``  tables maintained by Structured Streaming
* ``plans``      end-to-end reports and jobs, each taking a session and a source
"""

__version__ = "0.2.0"
