"""ledgerlens: per-user feature engineering and risk scoring on Spark.

The library turns a user profile table, an app-operation log and a payment
transaction log into one wide feature row per user, adds out-of-fold target
encodings, and cross-validates gradient-boosted trees to score unlabelled
users.  Every operator is a ``DataFrame -> DataFrame`` transformation built
from Spark SQL expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and fuses the aggregates.

Subpackages:

* ``sources``   - declared schemas, raw-table readers, validation, sinks
* ``functions`` - column expressions (time parsing, ordinals, ratios, stats)
* ``operators`` - the feature, encoding, text and model operators
* ``plans``     - the staged jobs (prepare, features, scoring) and the
                  per-query entry points taking ``(spark, data_dir)``
* ``streaming`` - incremental versions of two per-user aggregates
"""

__version__ = "0.1.0"
