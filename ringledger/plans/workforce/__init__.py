"""Agent time-use analytics based on the agent log."""
