"""Jobs that export results for people and downstream systems, as text reports and database tables."""
