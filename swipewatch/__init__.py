"""Card-fraud analytics on Apache Spark.

The packages are layered; each depends only on those listed before it.

``functions``  column expressions: time, money, rounding, metrics, validation, seeded random values
``sources``    schemas, raw CSV exports, stored tables and result files
``operators``  skew-resistant operators: ordering, trailing windows, lookups, nearest neighbours
``analytics``  features and reports as DataFrame transformations
``models``     training sets, resampling, classifiers, experiments and scoring
``streaming``  Structured Streaming jobs on the live feed
``plans``      ready-to-run jobs of the form ``job(spark, data_dir) -> DataFrame``

``policy`` holds the business assumptions, ``session`` the Spark configuration, and ``cli`` the command-line interface.
"""

__version__ = "0.1.0"
