"""Training data preparation for language models: archiving, filtering, deduplication, mixing and packing.

Document operators read the columns `doc_id` and `text`. Unless documented otherwise:

- null text is treated as empty, and null ids sort last;
- rows with the same id but different text are distinct documents;
- other columns pass through, except that an output column replaces an input column of the same name.
"""
