"""DataFrame-to-DataFrame steps that the named jobs are built from."""
