"""Reading log lines and topic messages, and writing reports, alerts and request tables."""
