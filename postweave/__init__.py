"""postweave: forum-post collection, loading, media labelling and streaming jobs on Apache Spark.

Every job is a DataFrame transformation over landed tables (submissions, post files, topic
messages, fetched media, annotator tags). Jobs take the folder holding those tables as an argument
and return DataFrames, or write them with the sinks in :mod:`postweave.sinks`.

The package registers itself for pickling by value, so the Python stages it ships to executors
(picture inspection, labelling, fetching, storage) run even where executors cannot import it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
