"""Structured Streaming jobs that update versioned tables incrementally as rows arrive.

Their results do not depend on arrival order, lateness or batch boundaries, so none of them uses a
watermark: a watermark bounds state by discarding late rows.
"""
