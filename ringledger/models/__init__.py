"""Statistical and predictive models trained on the logs and the central table."""
