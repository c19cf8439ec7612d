"""Corpus preprocessing for language-model training: filtering, deduplication, tokenization, formatting and sharding.

Unless documented otherwise, operators return one row per input row, including duplicates, and treat null text
as empty. Texts are never truncated, and empty input produces empty output. Output columns overwrite input
columns of the same name; no other column names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
