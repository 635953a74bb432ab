"""Structured Streaming jobs over the event stream, their sinks and a file-drop replay."""
