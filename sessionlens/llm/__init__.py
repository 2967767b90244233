"""Text corpus preparation for language model training: filter, deduplicate, tokenize and pack.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators that
add columns overwrite input columns of the same name and pass all others through. Empty input yields
empty output. Nothing else in the library depends on this subpackage.
"""
