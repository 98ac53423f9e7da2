"""DataFrame-to-DataFrame operators, one module per subject.

Each module keeps, beside its operators, DuckDB SQL that states the same
result over the raw tables; the test suite runs both and compares.
"""
