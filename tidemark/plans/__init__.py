"""Table specifications and the jobs that run the replication end to end."""
