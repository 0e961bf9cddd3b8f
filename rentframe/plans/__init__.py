"""End-to-end batch jobs. Each takes its folders, table names and run date as arguments."""
