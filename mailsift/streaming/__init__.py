"""Structured Streaming jobs that keep the mail table and running counts current as message
files arrive. Every job keeps its progress in a checkpoint and can be stopped and restarted."""
