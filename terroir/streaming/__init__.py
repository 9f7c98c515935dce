"""Structured Streaming jobs.

Every job reads a folder as a file stream, keeps its progress in a
checkpoint folder and writes to an exactly-once sink (the file sink's log,
or a ``foreachBatch`` write that replaces its own batch), so a job stopped
or failed at any point restarts without losing or repeating output. The
default trigger drains what is available and stops; pass
``trigger={"processingTime": "1 minute"}`` to run continuously.
"""
