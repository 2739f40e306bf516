"""Reading raw tables with declared schemas, and the service's table store."""
