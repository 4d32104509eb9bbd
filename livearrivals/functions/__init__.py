"""Column expressions shared by the batch and streaming jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; nothing calls back into Python per row.
"""
