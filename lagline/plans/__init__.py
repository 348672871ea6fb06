"""Jobs and reports. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write output also take `out_dir`. Rerunning a job with the same `out_dir` resumes it from where
it stopped; if `out_dir` is omitted, the job uses a new directory under `spark.checkpoint.dir`.
"""
