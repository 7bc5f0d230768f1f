"""geostream: land vehicle location events from a message topic as Parquet, on Spark.

The library is a set of DataFrame -> DataFrame functions that work unchanged on
batch and streaming input, plus the streaming jobs that move messages from a
topic (Kafka, or a folder of envelope files) into a Parquet table, and the
reports a data team runs over the topic, the landed table and the producer's
delivery reports.

Subpackages
-----------
functions  column expressions (hash-derived fields, event-time parsing, rules)
operators  DataFrame operators (decode/encode, validation, sketches, sequences)
sources    readers and writers (tables, topic transport, Parquet sinks)
streaming  Structured Streaming jobs (ingest, windows, stateful operators)
plans      the named jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so pandas UDFs and
# mapInPandas functions run on executors that do not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
