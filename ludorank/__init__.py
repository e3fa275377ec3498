"""ludorank: a PySpark ratings analytics and recommendation engine.

Raw review exports are cleaned, reviewers get dense ids, game and reviewer
summary tables are built, rating activity is profiled, explicit-rating
factor models are trained, evaluated and tuned, and top-N recommendations
are served for one reviewer, a request log or every reviewer at once. A
delimited rating feed is ingested as a stream into keyed tables.

Every step is a function over DataFrames: Spark SQL and MLlib do the work;
numpy runs only inside Arrow batches of the ranking and solving steps.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions to Python workers by value, so executors need
# no installed copy of it for the Arrow-batched steps.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
