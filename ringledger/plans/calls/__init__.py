"""Call activity and lead analytics based on the call log."""
