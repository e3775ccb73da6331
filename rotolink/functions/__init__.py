"""Column expressions over whole tables; all are built-in Spark functions (no Python UDFs)."""
