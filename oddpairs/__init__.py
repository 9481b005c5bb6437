"""Odd-occurrence analysis of key/value data held in untidy delimited files, on Spark.

Reads any mix of comma- and tab-separated files (or landing tables that
describe them), drops headers, reads empty fields as zero, parses strictly or
leniently, and finds the values that occur an odd number of times per key
across the whole dataset.  Every step is a DataFrame operator built from
Spark built-in expressions.
"""

__version__ = "0.1.0"
