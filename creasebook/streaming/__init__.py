"""Structured Streaming jobs that keep warehouse tables up to date.

Each job returns its running query. When restarted on the same warehouse, it resumes from its
checkpoint without losing or duplicating input.
"""
