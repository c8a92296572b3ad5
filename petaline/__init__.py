"""petaline: feature engineering and classification of specimen measurements on Spark.

The library turns raw measurement tables into standardized polynomial feature
vectors, splits them into exact stratified train/test sets, trains and
evaluates L1-regularized multinomial logistic regressions, keeps fitted models
and their results by run id, and scores rows in batch, per request or with
Structured Streaming.  Every data step is a DataFrame plan; only model
coefficients, statistics and metrics ever reach the Spark driver.

Subpackages:

- ``functions``: Column-expression builders (term order, vectors, scoring).
- ``operators``: DataFrame-to-DataFrame operators (fit, validate, split,
  train, evaluate, request scoring).
- ``sources``: stored-schema datasets, CSV line parsing, the run table and
  the model store.
- ``plans``: end-to-end batch jobs and reports over the run and model tables.
- ``streaming``: the continuous variants of the ingest, validation and
  scoring jobs.
"""

import sys

__version__ = "0.1.0"


def _ship_code_by_value() -> None:
    # Functions that run on executors (solver passes, batch scorers, model
    # UDFs) are serialized together with this package's code, so executors
    # need no installed copy of it.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()
