"""Structured Streaming building blocks: table streams, idempotent batch
sinks, pane-based sliding windows and running per-key tables."""
