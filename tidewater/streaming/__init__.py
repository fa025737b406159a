"""Structured Streaming helpers: restartable runs, batch-wise commits, row frames in
event-time order, a file-backed topic and running totals."""
