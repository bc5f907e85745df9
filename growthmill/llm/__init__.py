"""Text corpus preparation for LLM training: filtering, deduplication, scrubbing, formatting and packing.

Each operator has its own module and works on DataFrames; ``queries`` applies them to a data folder. This
package depends on the rest of the library, never the reverse. See this package's ``README.md`` for a guide.
"""

import sys

from pyspark import cloudpickle

# Serialize helpers by value with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
