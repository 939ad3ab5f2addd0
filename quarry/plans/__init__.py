"""Jobs built from the operators, and every named query as ``fn(spark, data_dir)``."""
