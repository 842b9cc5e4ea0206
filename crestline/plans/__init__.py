"""Models: staged tables, shop features, marts, task and revenue analytics, quality checks."""
