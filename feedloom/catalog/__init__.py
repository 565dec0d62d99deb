"""DataFrame views of the catalog exports: products, variants, inventory and related entities."""
