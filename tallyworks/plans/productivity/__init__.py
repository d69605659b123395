"""Per-member credit attribution and the data marts that serve it to the dashboard."""
