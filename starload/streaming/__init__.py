"""Structured Streaming front ends: streamed fact loads, late-order alerts, customer upserts."""
