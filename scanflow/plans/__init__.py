"""Report and job plans over the imaging tables, each returning a lazy DataFrame."""
