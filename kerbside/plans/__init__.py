"""Multi-stage jobs for a scheduler to call."""
