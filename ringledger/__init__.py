"""Call-center reporting on Spark: aggregates per-site dialer logs into a central daily report."""

__version__ = "0.1.0"
