"""Generic keyed-series operators.

Every operator takes ``keys`` (the columns that identify a series; ``()`` is a
single series) and ``ts`` (the ordering timestamp) and returns a lazy DataFrame.
"""
