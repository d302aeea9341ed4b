"""Change tracking across feed snapshots."""
