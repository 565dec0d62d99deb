"""Streaming jobs that incrementally update tables as exports and pulls arrive.

Late data is never dropped, so these jobs use no watermarks. Results depend only on which rows have arrived,
regardless of arrival order, duplicates or micro-batch boundaries.
"""
