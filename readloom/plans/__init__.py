"""Job definitions. Each job reads a site's data directory, composes operators and returns a DataFrame.

Every job is called as ``job(spark, data_dir)``. Jobs that write output also take ``out``, the output
root. Pass the same root again to reuse or resume earlier work. If it is omitted, the job writes to a new
directory under ``spark.checkpoint.dir``.
"""
