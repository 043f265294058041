"""Column expressions built only from native Spark functions, avoiding Python UDF overhead."""
