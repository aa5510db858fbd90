"""The daily report, its intermediate steps and supporting views."""
