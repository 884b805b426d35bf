"""Reading and writing tables, decoding and encoding topic messages."""
