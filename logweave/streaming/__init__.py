"""Structured Streaming jobs over arriving log files, syslog files and captures."""
