"""Column expressions shared by the jobs. Each takes a column name or SQL expression and runs in the JVM."""
