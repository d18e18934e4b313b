"""Structured Streaming jobs.

Each job keeps its state in a single directory and resumes from it after a stop or a crash.
"""
