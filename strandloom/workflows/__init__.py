"""Multi-stage pipelines that persist their results in a project folder, and file-to-file batch jobs."""
