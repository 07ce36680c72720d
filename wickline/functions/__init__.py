"""Column expressions: candle metrics, UTC calendar helpers and CSV text handling.

Everything here returns a ``Column`` built from built-in Spark functions, so
it stays inside whole-stage code generation.
"""
