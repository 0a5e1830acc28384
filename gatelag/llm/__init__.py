"""Text corpus preparation for language-model training: extraction, scans, deduplication, mixing and sharding.

Documents are DataFrames with `doc_id` and `text`, and pages have `page_id`, `url` and `html`. Each operator selects
the columns it needs first, so extra columns may have any name. Intermediate tables are written to
`spark.checkpoint.dir`, where they survive executor loss. The rest of the library does not import this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
