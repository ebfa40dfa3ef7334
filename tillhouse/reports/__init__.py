"""Reports on sales, plan, menu and service."""
