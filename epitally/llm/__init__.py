"""Text corpus preparation for language model training: filtering, deduplication, mixing and storage.

Operators take document DataFrames with an integer ``doc_id`` column and a ``text`` column. Operators that add
columns overwrite existing columns with the same names and preserve all other input columns.
"""

from epitally.session import register_pickle_by_value

register_pickle_by_value(__name__)
