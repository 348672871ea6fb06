"""Structured Streaming jobs that process an input table incrementally as its files arrive.

Each job stores its checkpoint next to its output table in `out_dir`, so a restart reads only new files
without losing or duplicating rows. `files_per_batch` limits the micro-batch size. By default, a job
processes all available data, stops and returns its table; with `poll_seconds` it keeps running.
"""
