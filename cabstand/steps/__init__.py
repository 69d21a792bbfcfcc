"""Individual steps of the fare and demand jobs, runnable in isolation to debug a table."""
