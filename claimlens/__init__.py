"""claimlens: healthcare claim-cost analytics and sparse linear algebra on Spark.

Every operator is a function from DataFrames to DataFrames. Row-scale work
runs as Spark joins, aggregations and windows; only result-sized values
(a few quantiles, a feature-sized solve) ever reach the driver.

Subpackages:

* ``functions``  - column expressions (lenient parsing, text rendering).
* ``sources``    - readers with declared schemas, coordinate-line readers, sinks.
* ``operators``  - curation, KPIs, distributions, quality checks, matrices, regression.
* ``plans``      - file-to-file jobs composed from operators.
* ``streaming``  - Structured Streaming versions of the curation jobs.
* ``catalog``    - named queries over a folder of input tables.
"""

__version__ = "0.1.0"
