"""Structured Streaming jobs that update stored tables incrementally.

Each job processes the files added since its last run and then stops; `live` can also run
continuously. No job sets a watermark, because a flight's rows arrive over many months and
late-arriving data must never be dropped.
"""
