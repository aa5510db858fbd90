"""Trial runs of the jobs that modify stored tables."""
