"""Column expressions used by the pipelines (all built-in, JVM-side)."""
