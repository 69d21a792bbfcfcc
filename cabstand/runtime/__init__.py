"""The session, and the storage that its executors share."""
