"""Streaming versions of the batch loads, plus monitoring of the partner service.

Each ``start_...`` function takes a streaming DataFrame, a target directory and a checkpoint location, and returns
the running query. Restarting from the same checkpoint resumes without losing or duplicating rows.
"""
