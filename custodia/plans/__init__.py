"""Dataset jobs and reports, each a function of ``(spark, root)`` or of input DataFrames."""
