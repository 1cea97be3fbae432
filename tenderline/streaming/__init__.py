"""Streaming jobs whose results are independent of batch boundaries, input order and restarts."""
