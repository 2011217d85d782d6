"""ludorank: a Spark-native collaborative-filtering pipeline for game behaviour logs.

The package turns a raw play/purchase log into implicit ratings, gives users and
games dense ids, makes a repeatable per-user train/validation split, trains a
biased matrix-factorization model with block-parallel stochastic gradient
descent, and evaluates, stores and batch-scores that model.  Every stage is a
DataFrame-in, DataFrame-out function so that Catalyst plans the work and nothing
but scalars reaches the Spark driver.

Layout:

* ``sources``    -- declared schemas, table readers, JDBC ingestion, storage round trips
* ``functions``  -- reusable column expressions (validity, text cleaning, hashing, dot products)
* ``operators``  -- DataFrame operators (ratings, ids, split, statistics, scoring, SGD, neighbours)
* ``plans``      -- whole jobs over a folder of tables (prepare, train, score, refresh)
* ``streaming``  -- Structured Streaming versions of the incremental jobs
"""

import sys

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle the package's functions by value into Python tasks, so executors
    run the kernels without an installed copy of the package."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
