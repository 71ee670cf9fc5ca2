"""Structured Streaming jobs.

Each ``*_writer`` function defines a streaming query without starting it. ``roadpulse.streaming.runner`` sets its
checkpoint location and either processes the available backlog or keeps the query running.
"""
