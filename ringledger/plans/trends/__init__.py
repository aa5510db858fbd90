"""Weekly and monthly trends computed from the central report table."""
