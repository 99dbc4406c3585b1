"""dayforge: a daily social-media batch on Spark.

Raw forum items and a microblog export are landed (bronze), normalised into shared
``posts`` and ``users`` tables (silver), summarised into six reporting tables with a
data-quality score (gold), and upserted into a serving database. Every step is a
DataFrame function, so any day, or a whole span of days, is one Spark plan.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run inside tasks (the HTML entity decoder and
# the fetch adapters) are shipped by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
