"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames, with a general interface,
and the ready-made job that applies it to the tables of one folder:

- ``toxicity``: character n-gram classifier and filter
- ``simhash``: near-duplicate documents by 64-bit fingerprints
- ``decontamination``: benchmark passages inside training documents
- ``substring_dedup``: passages repeated across documents
- ``mixing``: sampling of sources to target weights
- ``token_counts``: exact token counts without encoding
- ``token_store``: token ids as searchable compressed shards
- ``vector_dedup``: near-duplicate embeddings
- ``chat_format``: records of any layout as marked-up training chats
- ``licences``: licence notices inside documents
- ``earlier_copies``: removal of long strings that occur earlier in the corpus
- ``vector_codes``: vectors as a few bytes each, with fitted codebooks
- ``resampling``: drawing documents that resemble a target corpus

Python code that runs on executors is pickled by value, so only the driver
needs this package on its path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
