"""Whole jobs over a folder of source tables, one function ``(spark, data_dir)`` each."""
