"""Text corpus preprocessing for language model training: scoring, filtering, deduplication and tokenization.

Each operator takes a DataFrame with a ``text`` column, plus an integer ``doc_id`` if it compares rows, and returns
the same rows with output columns added. All operators follow these rules:

- Other columns pass through, regardless of name or value, unless an output column of the same name replaces them.
- Null text is treated as having no words. Text is never truncated, regardless of length.
- Duplicate rows get identical results. Empty input produces empty output.

The rest of Quayside does not depend on this package.
"""
