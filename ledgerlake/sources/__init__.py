"""Reading and writing: given tables, landed envelopes, raw loads and exports."""
