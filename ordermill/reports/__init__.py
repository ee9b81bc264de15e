"""Reports, each implemented as a DataFrame transformation with a ``(spark, data_dir)`` query entry point."""
