"""Prepare text corpora for language model training: filter, deduplicate, mix and pack.

Unless documented otherwise, operators take documents with an integer `doc_id` and a `text`, and:

- null text is treated as an empty string;
- rows with a null `doc_id` cannot be referenced and are dropped;
- rows with a duplicate `doc_id` are separate documents, and each gets its own result;
- other columns are ignored, regardless of name;
- empty input produces an empty result with the usual schema;
- texts are processed in full, regardless of length.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
