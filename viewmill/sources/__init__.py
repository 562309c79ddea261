"""Storage access for input tables, the message log, output tables and scratch space."""
