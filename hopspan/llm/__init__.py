"""Prepare a text corpus for language-model training: filter, deduplicate, tokenise and shard.

Unless its docstring says otherwise, an operator takes a DataFrame with a string column `text`,
preserves all rows and columns, and adds its output columns. An input column with the same name as
an output column is overwritten; no other column names are reserved. Nothing else in the library
depends on this package.
"""

from hopspan.plans.shipping import register_module_by_value

register_module_by_value(__name__)
