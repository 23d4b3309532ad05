"""Structured Streaming jobs: incremental loads, de-duplication, windows and alerts.

Every job reads a landing folder as a file stream, keeps its progress and state in a
checkpoint folder, and writes to a sink whose commits are tied to that checkpoint, so a
stopped job resumes where it left off without losing or repeating input.
"""
