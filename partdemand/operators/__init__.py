"""DataFrame-to-DataFrame transformations that do not take paths or publish output."""
