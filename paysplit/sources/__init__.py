"""Readers and writers: typed billing extracts, the profit cache, report sinks."""
