"""Structured Streaming variants: the raw tables read as streams of landed rows.

Each job reads its source with ``readStream`` and a declared schema, keeps
its progress in a checkpoint under the cluster's checkpoint folder, and
writes through an exactly-once sink, so a stopped job resumes where it left
off without emitting or counting anything twice.  ``run_available`` drains
what has landed (``trigger(availableNow=True)``) and returns the sink's
current content.
"""
