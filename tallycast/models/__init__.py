"""Fitted models. Spark partitions the series and aggregates partial results, which tasks compute in NumPy."""
