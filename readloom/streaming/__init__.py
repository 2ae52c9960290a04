"""Structured Streaming jobs that incrementally update stored tables.

Late data is always processed, so no job sets a watermark. Without a trigger interval, a job
processes all available data and then returns. With an interval such as ``"1 minute"``, it returns
immediately and its query keeps running. A job restarted on the same store resumes from its
checkpoint.
"""
