"""Load procedures for the staging and core layers."""
