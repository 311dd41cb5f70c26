"""Structured Streaming jobs.

Each job stores its checkpoint and output under one directory and resumes with exactly-once
semantics. Late and duplicate rows can arrive after any delay, so no job uses a watermark.
"""
