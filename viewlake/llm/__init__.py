"""Operators that turn a table of documents into training data for language models.

Each operator takes a DataFrame with `doc_id` and `text` columns. Unless documented otherwise, null
text is treated as empty, other columns are ignored regardless of name, empty input produces empty
output, and every input row, including duplicates, produces one output row.
"""

from viewlake.session import register_module_by_value

register_module_by_value(__name__)
