"""DataFrame -> DataFrame building blocks of the inventory and the catalog."""
