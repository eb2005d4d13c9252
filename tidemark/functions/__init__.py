"""Column expressions used inside jobs; all built-in, JVM-side functions."""
