"""Readers and writers: log archives, landing folders, the topic, the alert table."""
