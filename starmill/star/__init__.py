"""Business rules of the star schema, expressed as DataFrame transformations. This package performs no writes."""
