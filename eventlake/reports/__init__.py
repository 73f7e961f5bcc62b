"""Reports on the warehouse tables: dashboards, sales, stock and customers."""
