"""Streaming jobs that incrementally update stored results as rows or files arrive.

Each run processes the data that arrived since the previous run, then stops. Late data is always
accepted, so there are no watermarks, and results don't depend on arrival order or batching.
"""
