"""Reading corpora and warehouses, and writing warehouses."""
