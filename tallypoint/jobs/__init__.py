"""End-to-end batch jobs that take paths, read and write files, and can be rerun if interrupted."""
