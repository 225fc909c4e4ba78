"""Slow, pure-Python reference implementation of every job. It shares no code with the library."""
