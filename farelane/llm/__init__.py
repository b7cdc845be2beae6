"""Training-data operators: cleaning, deduplication, decontamination, scoring and packing.

Each module holds one operator over a table of documents or pages.  Columns
named by arguments are the only ones an operator reads, so further columns of
any name are harmless.  A null text counts as an empty one.
"""
