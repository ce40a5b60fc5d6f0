"""Text corpus preparation for language-model training: extraction, scoring, deduplication and mixing.

Each operator reads only the columns listed in its docstring, so other columns may have any name.
Words, shingles and lines are identified by 64-bit hashes.
"""
