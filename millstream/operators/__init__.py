"""DataFrame-in, DataFrame-out operators; each works on batch frames and, where Spark allows, streams."""
