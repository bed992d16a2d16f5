"""Jobs that apply the operators to the weather tables.

Every job is a function ``job(spark, input_dir, ...)`` that returns a DataFrame. Jobs that also write output
accept ``output_dir``, which defaults to a new subdirectory of the shared directory. Jobs that can be expressed
in SQL have a DuckDB reference query alongside them, in a file named after the job, and the tests compare the
two results.

Unless a job documents otherwise, inputs are deduplicated to the latest pull per location and timestamp.
"""
