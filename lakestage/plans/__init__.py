"""The pipeline stages, the resumable pipeline and jobs over input tables."""
