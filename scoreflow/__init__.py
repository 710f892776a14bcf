"""scoreflow: batch and streaming analytics for game events, text files and message topics.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark's DataFrame API, so
Catalyst plans it, Tungsten runs it, and the same code serves tables and streams wherever Spark
allows.  Sub-packages:

* ``sources``   - table, text, stream and topic readers with declared schemas
* ``functions`` - column expressions: parsers, tokenizers, window bounds, report layouts
* ``operators`` - reusable DataFrame operators: score totals, spam filter, joins, aggregates
* ``streaming`` - Structured Streaming jobs: leaderboards, final window totals, stream joins
* ``sinks``     - text, table, upsert and topic writers
* ``plans``     - complete jobs over a folder of input tables, one function per job
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (caller-written aggregates, flat maps, the pane emitter) is
# pickled by value, so executors run it without scoreflow being installed on them.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
