"""End-to-end batch jobs that read input tables or files and write results and reports."""
