"""Models built on the warehouse tables, with training and inference run on the cluster."""
