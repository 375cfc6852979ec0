"""Readers: stored tables, topic record frames, app-log text and JDBC."""
