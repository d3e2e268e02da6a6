"""Structured Streaming jobs: running counts, model refresh, request answers, record ingest.

Every job keeps its progress and state in a checkpoint folder, so it can be
stopped and restarted (or lose executors) without losing or repeating input.
"""
