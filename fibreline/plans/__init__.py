"""Reports and jobs, one function per result, each taking ``(spark, data_dir)``.

``data_dir`` is the landing folder of the raw extracts. Where a result can be
stated exactly in SQL, the module carries that statement as a constant next
to the function (DuckDB dialect, over views named after the extracts); the
tests compare both.
"""
