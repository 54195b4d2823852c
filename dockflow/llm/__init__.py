"""Training-data preparation: cleaning, deduplicating, formatting and packing text corpora.

Operators take and return DataFrames.  They read only the columns they name
(by default ``doc_id`` and ``text``), so further columns of an input never
clash with theirs; intermediate tables go to the shared work folder.
"""
