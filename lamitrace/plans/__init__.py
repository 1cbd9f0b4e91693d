"""End-to-end jobs: the three reports, the stored tables and the command line."""
