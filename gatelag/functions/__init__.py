"""Column expressions and small DataFrame helpers, built only from functions that run in the JVM."""
