"""File layout and safe overwrites for the medallion layers."""
