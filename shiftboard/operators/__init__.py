"""DataFrame -> DataFrame building blocks shared by the feeds and the profiles."""
