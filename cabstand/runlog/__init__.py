"""Job run logging and reporting."""
