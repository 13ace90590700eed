"""Structured Streaming jobs: topic consumer, producer over landed calls, live counters.

Every job keeps its checkpoint next to its output under one root folder, so a
restart with the same root resumes where the last run stopped. Jobs run with
``availableNow`` by default: they process what has arrived and stop.
"""
