"""Text corpus preparation for language model training: filter, deduplicate, mix, tokenize and shard.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Each operator reads only
its documented columns, so other columns may have any name. The rest of the library does not
depend on this package.
"""

from cabstand.operators.frames import pickle_module_by_value

pickle_module_by_value(__name__)
