"""Structured Streaming forms of the incremental jobs.

Each stream reads its source table as files (``readStream``) and runs with
``trigger(availableNow=True)`` so that it processes what has arrived and stops;
its checkpoint lives under the shared work folder, so a restart resumes after
the last committed micro-batch. Stateful work either uses watermarks (sliding
and tumbling window counts) or keeps state in tables through ``foreachBatch``
(days are recomputed from everything landed so far), which makes the result
independent of how arrivals are split into micro-batches.
"""
