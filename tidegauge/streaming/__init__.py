"""Streaming entry points that update results as events arrive. Each returns its running ``StreamingQuery``.

``progress`` is the directory for a stream's checkpoint and state. Restarting with the same directory resumes
without data loss or duplicates. ``every`` is the trigger interval (such as ``"1 minute"``). If it is set, the stream
runs until stopped; otherwise it processes the available data and terminates.
"""
