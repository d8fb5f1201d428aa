"""Analytics over posts and vector points, implemented as DataFrame transformations."""
