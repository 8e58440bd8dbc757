"""Where data comes from and goes to: tables, snapshot files, the service and databases."""
