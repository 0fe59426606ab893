"""deedflow: Spark-native cleaning, market statistics and price models for property registry data.

The library turns a raw bilingual land-registry export into a cleaned transaction table,
derives price per square metre and area-by-quarter market statistics, builds model
features, and trains and cross-validates tree ensembles and a feed-forward network.
All row-level work runs as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- declared schemas, table readers and writers, working folders.
* ``functions`` -- column expressions (text rules, date parsing, keyed hashing).
* ``operators`` -- reusable DataFrame -> DataFrame steps and fitted transformers.
* ``plans``     -- end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs over the change feed and request stream.
"""

__version__ = "0.1.0"
