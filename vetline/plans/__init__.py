"""Report and job plans over extraction records and their neighbouring tables."""
