"""Reading the warehouse tables and writing report tables."""
