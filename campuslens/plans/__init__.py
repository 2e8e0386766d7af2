"""Report plans: lazy DataFrame transformations over the warehouse tables."""
