"""Reports over the analysis view, each a lazy DataFrame-to-DataFrame function."""
