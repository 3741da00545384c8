"""Reading and writing lake zones, warehouse tables and weekly dumps."""
