"""Structured Streaming jobs.

Each ``start_*_stream`` function starts a query and returns it. By default the query processes all
available data and stops; with a ``trigger_interval`` such as ``"1 minute"``, it keeps running. Offsets
and state are checkpointed in the workspace, and micro-batch processing is idempotent, so a query
can be stopped at any time and restarted on the same workspace.
"""
