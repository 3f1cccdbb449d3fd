"""Structured Streaming jobs for continuously arriving data.

Trips can arrive weeks late and must not be dropped, so these jobs set no watermark. Without one,
Spark's state store would grow without bound, so all state is kept in tables instead.

Each job takes a streaming DataFrame and a lake, and returns the started query. By default it stops
after processing all available data. When restarted on the same lake, it resumes from its
checkpoint.
"""
