"""Medallion layers: Bronze (raw, typed), Silver (cleaned and joined) and Gold (reporting marts)."""
