"""DataFrame-to-DataFrame transformations.

The operators share a few schemas:

* a *raw panel*: string columns `year_week`, `series` and `target`, including duplicates and invalid values;
* *cells*: the same columns with one row per series and week, and a numeric `target`;
* *records*: one row per series, where `target` is an ordered array of counts with nulls for missing values.

A series has at most one cell per period. Once rows are aggregated or deduplicated into cells, the number of
periods therefore bounds the size of every per-series group and window, however skewed the input was.
"""
