"""Structured Streaming versions of the batch jobs.

Each ``run_*`` function starts a streaming query over files landing in a
folder, processes everything available (``availableNow``) and returns when
done; run it again later, with the same checkpoint folder, to pick up new
files.  Progress lives in the checkpoint, so a stop and restart neither
loses nor repeats results.  Sinks are either Spark's exactly-once file sink
or ``foreachBatch`` writes keyed by batch id, which a replayed batch
overwrites instead of duplicating.
"""
