"""Built-in jobs. Each takes a Spark session and the landing directory, and returns a DataFrame.

Jobs that persist tables write them under ``out``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning with the same ``out`` resumes the job and processes only new data.
"""
