"""End-to-end jobs, one function per published result. Each takes a
session and the folder of source tables (or a delivery path) and returns a
DataFrame."""
