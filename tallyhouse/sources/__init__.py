"""Readers and writers. Paths may be any URI supported by the session's Hadoop configuration."""
