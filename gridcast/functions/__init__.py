"""Column-level expressions shared by the jobs (all JVM-side, no Python UDFs)."""
