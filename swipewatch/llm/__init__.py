"""Text preprocessing for language model training. Nothing else in the library depends on this package.

``url_filter``       URL filtering with rules and per-host path templates learned from labelled URLs
``language``         compression-based language identification
``line_dedup``       deduplication of repeated line sequences
``passage_dedup``    deduplication of repeated sentence sequences
``simhash``          near-duplicate clustering
``decontamination``  benchmark contamination detection using ``phrase_index``
``pii``              PII replacement with keyed ``surrogates``
``bpe``              byte-level BPE encoding and decoding
``chat``             conversation tokenization with a loss mask
``vector_search``    exact top-k inner product search

Operators take and return DataFrames. ``jobs`` applies each one to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
