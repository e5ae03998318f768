"""DataFrame-to-DataFrame operators. They know nothing about storage and work on any
request table, whether read from files, a topic, or built in a test."""
