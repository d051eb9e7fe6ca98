"""DataFrame-to-DataFrame building blocks: features, models, rules and evaluation."""
