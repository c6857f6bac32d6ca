"""Streaming jobs that update tables incrementally as the crawler lands files.

Late data is never dropped, so none of the jobs uses a watermark. Each takes streams from
``runner.read_landing_stream`` and its own job directory, resumes from that directory on restart,
and is idempotent if Spark replays a batch.
"""
