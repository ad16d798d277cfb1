"""Column expressions shared by all jobs (JVM-side built-ins only)."""
