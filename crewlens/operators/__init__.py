"""DataFrame-to-DataFrame transformations. They do not handle paths or publish output."""
