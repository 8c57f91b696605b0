"""DataFrame → DataFrame operators of the replication job and its reports."""
