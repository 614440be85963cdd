"""Multi-step jobs that persist state between runs."""
