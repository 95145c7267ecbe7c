"""Loading, testing, auditing and repairing the three warehouse tables."""
