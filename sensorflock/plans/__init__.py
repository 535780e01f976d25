"""End-to-end jobs. Each takes its inputs and an output location, and returns the tables it wrote."""
