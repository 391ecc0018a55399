"""End-to-end analyses. Each module holds pure DataFrame functions and a ``run_*`` job per
analysis that loads its tables from an input folder."""
