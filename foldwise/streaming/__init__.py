"""Streaming jobs that read an input table's files and incrementally update an output table.

Each call processes the available files and then returns the output table. Calling it again with
the same ``output_dir``, on a schedule or after a failure, resumes from where it stopped.
None of the jobs uses a watermark, because late-arriving rows must never be dropped.
"""
