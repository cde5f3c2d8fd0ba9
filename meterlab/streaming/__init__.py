"""Structured Streaming jobs: ingest, hourly rollup and would-alert classification.

Each job reads the landed readings with ``readStream`` and applies every micro-batch with
``foreachBatch``. Micro-batches are merged into stored tables rather than held as streaming
aggregation state: no event-time cutoff is needed (a reading arriving days late still updates
its hour) and no state grows with the number of meter-hours ever seen.
"""
