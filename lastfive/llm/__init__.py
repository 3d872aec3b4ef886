"""Prepare text corpora for training language models: extract, filter, deduplicate and encode.

Operators add an output column and pass all other columns through. An input column with the same
name as an output is overwritten; no other names can collide. Null text is treated as empty.
"""

from lastfive.workspace import register_module_by_value

register_module_by_value(__name__)
