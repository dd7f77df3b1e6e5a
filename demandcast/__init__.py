"""demandcast: clickstream analytics and weekly demand forecasting on Spark.

The package is organised by layer:

* ``sources``   – reading the shop's event log, raw CSV lines and saved models;
* ``functions`` – column expressions (calendar keys, demand rounding, error metrics);
* ``operators`` – DataFrame -> DataFrame building blocks (profiles, funnels,
  weekly product panel, model preparation, model fitting and scoring);
* ``plans``     – end-to-end jobs that read tables from a folder and return or
  write results;
* ``streaming`` – Structured Streaming versions of the ingest and counting jobs.
"""

__version__ = "0.1.0"
