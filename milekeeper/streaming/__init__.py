"""Structured Streaming jobs that incrementally update tables as raw rows and files arrive.

The jobs use no watermarks because late data must never be dropped. Results are independent of
micro-batch boundaries and arrival order.
"""
