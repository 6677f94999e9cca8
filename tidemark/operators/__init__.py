"""DataFrame-to-DataFrame operators of the replication and its checks."""
