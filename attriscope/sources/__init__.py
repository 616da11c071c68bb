"""Readers and writers: declared schemas, extract validation, report runs, exports."""
