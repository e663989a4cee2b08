"""Warehouse jobs: each reads source extracts from a folder and returns a result.

A job function takes ``(spark, source_root)`` plus keyword parameters, writes
its tables into a fresh ``Warehouse`` under the session's shared checkpoint
folder (or one passed in), and returns the table it produced, read back.
"""

import datetime as _dt

DEFAULT_AS_OF = _dt.datetime(2025, 1, 1)
