"""DataFrame transformations that build the star schema."""
