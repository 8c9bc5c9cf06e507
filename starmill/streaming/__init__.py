"""Structured Streaming jobs that incrementally update warehouse tables as files and rows arrive.

Each job takes streaming DataFrames and a warehouse and returns a configured writer; the caller sets
the trigger and starts the query. Jobs can be stopped and restarted without losing or duplicating rows.
"""
