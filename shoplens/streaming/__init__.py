"""Structured Streaming jobs: ad-click counts, the click blacklist, click trends, topic
ingestion and publication, and continuous parsing of the action log.

Every job writes through ``foreachBatch`` into tables keyed by the micro-batch id, so a
replayed batch (after a restart from the checkpoint) rewrites nothing it already wrote.
"""
