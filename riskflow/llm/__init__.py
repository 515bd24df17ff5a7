"""Text preprocessing for language-model training: deduplication, filtering, redaction and tokenization.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- It returns one row per input row, including duplicates, with its result columns added. An input column
  with the same name as a result column is replaced; all others pass through, regardless of name.
- Null text is treated as empty, text is never truncated, and an empty input produces an empty result.
- Where order matters, documents are ordered by id (nulls last), with ties broken by a hash of the
  text. Rows with the same id and text are duplicates and get the same result.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
