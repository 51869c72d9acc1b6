"""Structured Streaming jobs: corpus files arriving in a folder.

Each job reads arriving files with a declared schema and keeps its progress
in a checkpoint folder, so a stopped job resumes where it left off: the
file source remembers which files it has taken, and every micro-batch's
writes are idempotent, so a batch replayed after a failure changes nothing.
"""
