"""Column expressions: cleaners, normalizers and patterns built from Spark SQL functions.

All of them run inside whole-stage code generation; none calls Python per row.
Patterns use Java's regex dialect with ``(?U)`` so that ``\\w``, ``\\s`` and ``\\d``
follow Unicode, as Python's do.
"""
