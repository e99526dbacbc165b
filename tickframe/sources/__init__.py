"""Readers and writers of the tick log, feed payloads and result tables."""
