"""Multi-step jobs that write the warehouse: import, staging load, report refresh, daily cycle."""
