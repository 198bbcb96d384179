"""The product catalog: brands, attributes and yields."""
