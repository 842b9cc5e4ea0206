"""Structured Streaming jobs over the event and task feeds.

Each job reads a file source incrementally, keeps its progress (offsets and state) in a
checkpoint folder, and writes each micro-batch into its own partition of the target, so a
replayed batch replaces exactly what it wrote before: restarts neither lose nor repeat rows.
"""
