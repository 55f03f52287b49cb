"""Corpus preparation for language model training: filtering, deduplication, search, mixing and tokenisation.

Documents have ``doc_id`` and ``text`` columns; vectors have ``vec_id`` and ``embedding`` columns.
Null text is always treated as empty, and empty input produces empty output. Operators that add columns
overwrite existing columns of the same name; all other operators read only the columns they specify.
"""

from roadpulse.session import register_pickle_by_value

register_pickle_by_value(__name__)
