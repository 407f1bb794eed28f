"""Text corpus preparation for language model training: filtering, deduplication, tokenization and archives.

A *documents* table has ``doc_id`` and ``text`` columns. Every operator processes whole texts, treats null text
as empty, ignores extra columns regardless of their names, and returns an empty result for empty input.
Row-wise operators produce a result for every row, including rows with null or duplicate ids. Operators that
compare rows require an id: they drop rows with a null id and document how they handle duplicate ids.
A text is never split across tasks, so the longest text must fit in a single task's memory.
"""
