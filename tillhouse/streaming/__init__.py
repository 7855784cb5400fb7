"""Structured Streaming jobs that keep tables current between daily builds.

Shop events can be duplicated or arrive weeks late, so no job uses a watermark or drops late data.
Each can be stopped at any point and resumes from its checkpoint without data loss or duplicates.
"""
