"""Multi-step pipelines that read input data and publish results."""
