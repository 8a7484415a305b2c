"""Build, update and query the warehouse tables."""
