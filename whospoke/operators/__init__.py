"""DataFrame -> DataFrame building blocks: chunking, scoring, timelines, splits, metrics."""
