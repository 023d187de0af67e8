"""Reports and audits on top of the rankings and their sources."""
