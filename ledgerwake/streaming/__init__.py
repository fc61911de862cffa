"""Structured Streaming jobs.

Each function returns a ``StreamingJob``, which can process the available data and stop, or run
continuously. No job sets a watermark, because changes can arrive weeks late and must still be
processed.
"""
