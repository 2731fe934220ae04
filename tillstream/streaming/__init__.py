"""Structured Streaming jobs: hourly sales, order intake and live cart contents.

Every stream writes through ``foreachBatch`` into a sink folder partitioned
by batch id and overwrites only its own batch's folder, so a batch replayed
after a restart leaves the sink as it was.  Readers reduce the sink to its
latest state.
"""
