"""DataFrame transformations for counting, information gain, tree training, scoring and evaluation."""
