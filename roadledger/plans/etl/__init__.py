"""ETL jobs that build the denormalised wide table of crashes, vehicles and persons from raw records."""
