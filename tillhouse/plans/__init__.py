"""Pipelines that orchestrate other jobs: warehouse build, analysis run, chart export and SQL interface."""
