"""Table pipelines: staging, detail layer, marts, checks and whole jobs."""
