"""Output sinks. All writes are idempotent: retrying after a failure does not duplicate rows."""
