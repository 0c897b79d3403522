"""Sinks: text and delimited files, message topics and keyed stores."""
