"""Indexing and search operators for lines of text `(folder, doc, line_id, text)`."""
