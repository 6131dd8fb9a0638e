"""Structured Streaming jobs that update stored tables from quotes, price sheets and change events.

Each job stores its tables and checkpoint in one directory. ``writer(stream)`` returns a
``DataStreamWriter`` for the caller to configure with a trigger and start, and ``read()`` returns
the current result. Restarted on the same directory, a job resumes without data loss or duplicates.
There are no watermarks, because late price lists and change events must still be processed.
"""
