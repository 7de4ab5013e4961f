"""Structured Streaming jobs that incrementally update stored tables as raw data arrives.

Devices upload weeks late and their clocks can be months ahead, so a watermark on device time
would drop valid rows. Jobs whose state grows over time therefore keep it in date-partitioned
tables rather than in the state store. Each micro-batch appends only its own partial results, which
are merged on read and periodically compacted on disk.

Every job returns a ``DataStreamWriter`` with its checkpoint location set. The caller chooses a
trigger and starts the query. Restarting with the same folder resumes from the checkpoint.
"""
