"""Incrementally update stored tables from file streams.

Rows may arrive arbitrarily late, so no watermark can bound Spark's state store. State that grows with the data
is kept in the output Parquet tables instead, and each batch accesses only the files near its keys.
"""
