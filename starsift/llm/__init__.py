"""Operators that turn a web crawl into training data for language models.

All operators follow these conventions:

- Documents have the columns `doc_id` and `text`, plus `lang` or `source` where documented.
- Each row is a separate document, even if its id is null or the row is a duplicate.
- Null text is treated as empty, and text is never truncated.
- Other columns pass through. An output column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are stored under `spark.checkpoint.dir`, and randomness comes from seeded
  hashes, so a task retried after executor loss produces the same rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
