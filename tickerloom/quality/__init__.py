"""Data quality checks for warehouse tables, price history and vendor deliveries."""
