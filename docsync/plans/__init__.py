"""Run plans: the replication run, its publication and the ready-made jobs."""
