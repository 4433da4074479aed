"""Text corpus preparation for language-model training.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Metric operators
return ``doc_id`` and their results, one row per input row, and read no other column. Filter
operators preserve the input columns, regardless of their names. Null text is treated as empty.

Nothing outside this package depends on it.
"""

from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)
