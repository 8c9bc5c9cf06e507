"""Warehouse storage: table definitions and the versioned releases that publish changes to them."""
