"""The cleaning and audit jobs as Structured Streaming queries."""
