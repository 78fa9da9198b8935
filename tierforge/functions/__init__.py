"""Column builders shared by every layer. All are JVM-side expressions (no Python UDFs)."""
