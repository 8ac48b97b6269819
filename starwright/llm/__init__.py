"""Text corpus preparation for language models: extraction, archives, filtering, deduplication, search and layout.

Operators take and return DataFrames. Those that add columns overwrite existing columns of the same name and
preserve all others, regardless of their names. Nothing else in the library depends on this package.
"""
