"""sparkbasket: analytics jobs for purchase, rating, page, recipe, identity-check and chat data on Spark.

Every public function takes and returns Spark DataFrames (trainers return ``pyspark.ml`` models).
The layout:

* ``sources``   - readers for delimited, JSON and text files, parquet tables and versioned keyed tables.
* ``functions`` - column expressions: lenient number parsing, quoted-cell splitting, map/JSON helpers,
                  vector math and reproducible hashing.
* ``operators`` - relational, aggregation, ranking, feature, classification, metric and
                  recommendation operators built from DataFrame primitives.
* ``plans``     - the named jobs over the project's tables (one function per job).
* ``streaming`` - Structured Streaming jobs over line streams.
"""

__version__ = "0.1.0"
