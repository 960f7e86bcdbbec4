"""End-to-end plans of the two commission channels and the monthly run."""
