"""Scratch space and persistent tables on the cluster's shared file system."""
