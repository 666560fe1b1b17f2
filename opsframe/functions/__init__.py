"""Column-expression builders. Everything here stays inside Spark's JVM code path."""
