"""DataFrame operators the pipelines are built from."""
