"""Column-level helpers: parsing, encoding, hashing and text rendering.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""
