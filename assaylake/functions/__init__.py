"""Shared column expressions. They use only Spark's built-in functions, so they run in the JVM."""
