"""Structured Streaming jobs over topic logs and the landed feed.

Every job checkpoints its progress, so a stopped job resumes where it left
off. Sinks are exactly-once: either Spark's file sink (its metadata log
commits each micro-batch once) or ``foreachBatch`` writers that replace a
folder named after the micro-batch id, so a replayed batch rewrites the
same rows instead of adding them again.
"""
